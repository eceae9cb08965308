WITH calendar AS (
    SELECT unnest(generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY))::DATE AS tx_date
    FROM times),
series AS (
    SELECT tx_date, count(tx_hash) AS tx_count
    FROM calendar LEFT JOIN times USING (tx_date) GROUP BY tx_date)
SELECT tx_date, tx_count,
       avg(tx_count) OVER (ORDER BY tx_date ROWS 6 PRECEDING) AS mean_7d,
       (sum(tx_count) OVER (ORDER BY tx_date))::BIGINT AS running_count,
       if(row_number() OVER (ORDER BY tx_date) < 56, NULL,
          sum(tx_count) OVER (ORDER BY tx_date ROWS 27 PRECEDING)
          / nullif(sum(tx_count) OVER (
                ORDER BY tx_date ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING), 0)) AS growth_28d
FROM series
