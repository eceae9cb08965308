WITH held AS (
    SELECT target, greatest(min(t.epoch_s) - c.epoch_s, 0) AS held_s
    FROM spends s
    JOIN targets ON target = address
    JOIN times c ON c.tx_hash = s.tx_hash
    JOIN times t ON t.tx_hash = s.spending_tx
    GROUP BY target, s.tx_hash, s.n, c.epoch_s)
SELECT target, count(*) AS spent_count, avg(held_s) AS mean_s,
       list(held_s ORDER BY held_s)[(count(*) + 1) // 2] AS median_s,
       list(held_s ORDER BY held_s)[(9 * count(*) + 9) // 10] AS p90_s,
       max(held_s) AS longest_s
FROM held
GROUP BY target
