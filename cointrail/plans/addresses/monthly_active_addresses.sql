WITH acts AS (
    SELECT address, month_label, 'receives' AS act FROM timed_outputs
    UNION ALL
    SELECT address, month_label, 'sends' FROM spends JOIN times ON times.tx_hash = spending_tx)
SELECT month_label,
       count(DISTINCT address) FILTER (act = 'receives') AS receiving_count,
       count(DISTINCT address) FILTER (act = 'sends') AS sending_count,
       count(DISTINCT address) AS active_count,
       count(DISTINCT address) FILTER (month_label = first_month) AS new_count
FROM (SELECT *, min(month_label) OVER (PARTITION BY address) AS first_month FROM acts)
WHERE address IS NOT NULL
GROUP BY month_label
