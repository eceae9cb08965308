SELECT t.tx_hash, list(s.address ORDER BY s.address) AS addresses,
       first(t.value_btc ORDER BY t.n DESC, t.value_btc DESC) AS donation_btc
FROM raw_vout_lines t
JOIN raw_vin_lines i ON i.spending_tx = t.tx_hash AND i.prev_n IS NOT NULL
JOIN raw_vout_lines s ON s.tx_hash = i.prev_tx
WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
GROUP BY t.tx_hash
