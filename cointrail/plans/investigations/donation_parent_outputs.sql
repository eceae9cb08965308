SELECT DISTINCT t.tx_hash, prev_tx, p.n AS parent_n, p.address AS parent_address,
       p.value_btc AS parent_btc
FROM outputs t JOIN inputs ON spending_tx = t.tx_hash JOIN outputs p ON p.tx_hash = prev_tx
WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
