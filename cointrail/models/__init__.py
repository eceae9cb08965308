"""Models trained on the ledger: classification, segmentation, forecasting and outlier detection."""
