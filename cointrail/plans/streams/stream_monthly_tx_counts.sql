SELECT month_label, tx_count FROM $monthly_tx_counts
