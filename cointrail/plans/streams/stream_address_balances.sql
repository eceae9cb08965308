SELECT o.address, count(*) AS receipt_count, sum(o.value_btc)::DECIMAL(26, 8) AS received_btc,
       count(u.value_btc) AS unspent_count,
       coalesce(sum(u.value_btc), 0)::DECIMAL(26, 8) AS balance_btc
FROM outputs o LEFT JOIN unspent u USING (tx_hash, n)
WHERE o.address IS NOT NULL
GROUP BY o.address
