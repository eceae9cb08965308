WITH shaped AS (
    SELECT month_label AS period,
           CASE WHEN in_count IS NULL OR out_count IS NULL THEN 'unknown'
                WHEN in_count > 2 AND out_count > 2 THEN 'many_to_many'
                WHEN in_count > 2 THEN 'fan_in'
                WHEN out_count > 2 THEN 'fan_out'
                ELSE 'simple'
           END AS kind
    FROM times JOIN declared USING (tx_hash)),
counted AS (
    SELECT coalesce(period, 'all') AS month_label, coalesce(kind, 'all') AS shape,
           count(*) AS tx_count
    FROM shaped GROUP BY CUBE (period, kind) HAVING count(*) > 0)
SELECT c.*, c.tx_count / whole.tx_count AS tx_share
FROM counted c JOIN counted whole ON whole.month_label = c.month_label AND whole.shape = 'all'
