SELECT from_address AS address, sum(flow_btc) AS donated_btc,
       count(DISTINCT spending_tx) AS tx_count
FROM flows
WHERE to_address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}' AND from_address IS NOT NULL
GROUP BY from_address
