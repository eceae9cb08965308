WITH gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY address ORDER BY epoch_s) AS gap_s
    FROM timed_outputs WHERE address IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap_s >= 86400) OVER (PARTITION BY address ORDER BY epoch_s) AS burst
    FROM gaps)
SELECT address, min(epoch_s) AS first_s, max(epoch_s) AS last_s, count(*) AS receipt_count,
       sum(value_btc)::DECIMAL(26, 8) AS received_btc
FROM numbered
GROUP BY address, burst
HAVING receipt_count >= 3
