SELECT month_label,
       coalesce(a.category, 'untagged') AS from_category,
       coalesce(b.category, 'untagged') AS to_category,
       sum(flow_btc) AS flow_btc, count(DISTINCT spending_tx) AS tx_count
FROM flows
JOIN times ON tx_hash = spending_tx
LEFT JOIN categories a ON a.address = from_address
LEFT JOIN categories b ON b.address = to_address
GROUP BY ALL
