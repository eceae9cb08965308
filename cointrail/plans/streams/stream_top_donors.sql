SELECT (row_number() OVER (ORDER BY sum(s.value_btc) DESC, s.address))::INT AS rank,
       s.address, sum(s.value_btc)::DECIMAL(26, 8) AS total_btc
FROM ledger_vout t
JOIN ledger_vin i ON i.spending_tx = t.tx_hash
JOIN ledger_vout s ON s.tx_hash = i.prev_tx AND s.n = i.prev_n
WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}' AND s.address IS NOT NULL
GROUP BY s.address
QUALIFY rank <= 10
