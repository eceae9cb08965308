WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(tx_date)), max(tx_date),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM times),
cutoffs AS (
    SELECT strftime(first_day, '%Y-%m') AS month_label,
           epoch(first_day + INTERVAL 1 MONTH) AS cutoff_s
    FROM months),
lives AS (
    SELECT value_btc, epoch_s AS created_s,
           (SELECT min(t.epoch_s) FROM inputs JOIN times t ON t.tx_hash = spending_tx
            WHERE prev_tx = o.tx_hash AND prev_n = o.n) AS spent_s
    FROM timed_outputs o)
SELECT month_label,
       CASE WHEN cutoff_s - created_s < 30 * 86400 THEN 'under_30d'
            WHEN cutoff_s - created_s < 365 * 86400 THEN 'under_365d'
            WHEN cutoff_s - created_s < 1095 * 86400 THEN 'under_1095d'
            ELSE 'older'
       END AS age_band,
       count(*) AS output_count, sum(value_btc)::DECIMAL(26, 8) AS held_btc
FROM lives JOIN cutoffs ON created_s < cutoff_s AND (spent_s IS NULL OR spent_s >= cutoff_s)
GROUP BY month_label, age_band
