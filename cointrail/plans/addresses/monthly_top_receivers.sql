WITH ranked AS (
    SELECT month_label,
           row_number() OVER (
               PARTITION BY month_label ORDER BY sum(value_btc) DESC, address) AS rank,
           address, sum(value_btc)::DECIMAL(26, 8) AS received_btc, count(*) AS receipt_count,
           date_trunc('month', min(tx_date)) AS first_day
    FROM timed_outputs WHERE address IS NOT NULL GROUP BY month_label, address)
SELECT r.* EXCLUDE (first_day), p.rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.address = r.address AND p.first_day + INTERVAL 1 MONTH = r.first_day
WHERE r.rank <= 10
