SELECT count(DISTINCT d.address) AS destination_count
FROM raw_vout_lines t
JOIN raw_vin_lines i ON i.prev_tx = t.tx_hash AND i.prev_n = t.n
JOIN raw_vout_lines d ON d.tx_hash = i.spending_tx
WHERE t.address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
