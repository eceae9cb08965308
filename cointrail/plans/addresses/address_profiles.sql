SELECT o.address, count(*) AS receipt_count, sum(o.value_btc)::DECIMAL(26, 8) AS received_btc,
       coalesce(sum(u.value_btc), 0)::DECIMAL(26, 8) AS balance_btc,
       min(epoch_s) AS first_paid_s, max(epoch_s) AS last_paid_s,
       (SELECT count(*) FROM payments WHERE receiver = o.address) AS funder_count,
       (SELECT count(*) FROM payments WHERE sender = o.address) AS destination_count
FROM outputs o LEFT JOIN unspent u USING (tx_hash, n) LEFT JOIN times USING (tx_hash)
WHERE o.address IS NOT NULL
GROUP BY o.address
