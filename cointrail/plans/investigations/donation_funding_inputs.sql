SELECT t.tx_hash, t.n, t.value_btc AS donation_btc, prev_tx, prev_n,
       s.address AS source_address, s.value_btc AS source_btc
FROM outputs t
JOIN inputs ON spending_tx = t.tx_hash
LEFT JOIN outputs s ON s.tx_hash = prev_tx AND s.n = prev_n
WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
