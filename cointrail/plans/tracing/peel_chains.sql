WITH RECURSIVE steps AS (
    SELECT tx_hash, min(value_btc) AS smaller, max(value_btc) AS larger, arg_max(n, value_btc) AS n
    FROM outputs
    WHERE tx_hash IN (SELECT spending_tx FROM inputs GROUP BY spending_tx HAVING count(*) = 1)
    GROUP BY tx_hash HAVING count(*) = 2 AND smaller < larger),
leads AS (
    SELECT tx_hash, min(spending_tx) AS next_tx
    FROM steps JOIN inputs ON prev_tx = tx_hash AND prev_n = n
    GROUP BY tx_hash HAVING count(*) = 1),
chains(first_tx, tx_hash, place) AS (
    SELECT tx_hash, tx_hash, 1 FROM steps WHERE tx_hash NOT IN (SELECT next_tx FROM leads)
    UNION ALL
    SELECT first_tx, next_tx, place + 1 FROM chains JOIN leads USING (tx_hash))
SELECT first_tx, arg_max(tx_hash, place) AS last_tx, count(*) AS step_count,
       sum(smaller)::DECIMAL(26, 8) AS peeled_btc, arg_max(larger, place) AS remaining_btc
FROM chains JOIN steps USING (tx_hash)
GROUP BY first_tx
HAVING step_count >= 3
