WITH receipts AS (
    SELECT * FROM raw_vout_lines WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}')
SELECT count(*) AS receipt_count, sum(value_btc)::DECIMAL(26, 8) AS total_btc,
       (SELECT count(DISTINCT d.address)
        FROM receipts t
        JOIN raw_vin_lines i ON i.prev_tx = t.tx_hash AND i.prev_n = t.n
        JOIN raw_vout_lines d ON d.tx_hash = i.spending_tx) AS destination_count
FROM receipts
