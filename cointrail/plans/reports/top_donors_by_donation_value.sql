SELECT (row_number() OVER (ORDER BY sum(t.value_btc) DESC, s.address))::INT AS rank,
       s.address, sum(t.value_btc)::DECIMAL(26, 8) AS total_btc
FROM raw_vout_lines t
JOIN raw_vin_lines i ON i.spending_tx = t.tx_hash
JOIN raw_vout_lines s ON s.tx_hash = i.prev_tx AND s.n = i.prev_n
WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
GROUP BY s.address
QUALIFY rank <= 10
