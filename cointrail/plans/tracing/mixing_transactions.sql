WITH denominations AS (
    SELECT DISTINCT ON (tx_hash) tx_hash, value_btc, count(DISTINCT address) AS receiver_count
    FROM outputs WHERE value_btc > 0
    GROUP BY tx_hash, value_btc ORDER BY receiver_count DESC, value_btc DESC),
senders AS (SELECT spending_tx, count(DISTINCT address) AS sender_count FROM spends GROUP BY 1)
SELECT tx_hash, sender_count, value_btc AS denomination_btc, receiver_count,
       (SELECT count(*) FROM outputs o WHERE o.tx_hash = d.tx_hash) AS output_count
FROM denominations d JOIN senders ON spending_tx = tx_hash
WHERE sender_count >= 3 AND receiver_count >= 3
