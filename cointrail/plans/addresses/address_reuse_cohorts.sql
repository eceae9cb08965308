WITH members AS (
    SELECT address, min(month_label) AS cohort_month, min(tx_date) AS first_date,
           count(*) OVER (PARTITION BY min(month_label)) AS cohort_size
    FROM timed_outputs WHERE address IS NOT NULL GROUP BY address)
SELECT cohort_month, date_diff('month', first_date, tx_date)::INT AS months_later,
       count(DISTINCT address) AS address_count, cohort_size,
       address_count / cohort_size AS reuse_share
FROM timed_outputs JOIN members USING (address)
GROUP BY cohort_month, months_later, cohort_size
