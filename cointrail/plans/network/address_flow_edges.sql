SELECT from_address, to_address, sum(flow_btc) AS flow_btc, count(DISTINCT spending_tx) AS tx_count
FROM flows
WHERE from_address IS NOT NULL AND to_address IS NOT NULL
GROUP BY from_address, to_address
