SELECT tx_hash, n, value_btc, spending_tx
FROM spends
WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
