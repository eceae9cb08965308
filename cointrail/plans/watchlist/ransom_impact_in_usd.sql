WITH cases AS (
    SELECT DISTINCT address, coalesce(case_name, 'unnamed') AS case_name
    FROM watchlist WHERE category = 'ransom'),
quotes AS (
    SELECT epoch_us(quoted_at) AS quoted_us, max(usd_per_btc) AS price
    FROM usd_rates WHERE usd_per_btc > 0 GROUP BY quoted_us),
priced AS (
    SELECT case_name, month_label AS period, value_btc, price
    FROM timed_outputs JOIN cases USING (address)
    ASOF LEFT JOIN quotes ON epoch_s * 1000000 >= quoted_us)
SELECT case_name, coalesce(period, 'all') AS month_label,
       count(*) AS receipt_count, count(price) AS priced_count,
       sum(value_btc)::DECIMAL(26, 8) AS received_btc,
       round(sum(value_btc::DECIMAL(26, 8) * price), 2)::DECIMAL(28, 2) AS received_usd
FROM priced
GROUP BY case_name, ROLLUP (period)
