WITH sizes AS (
    SELECT month_label, round(value_btc, 2)::DECIMAL(11, 2) AS size_btc, count(*) AS payment_count
    FROM timed_outputs WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}' GROUP BY ALL)
SELECT month_label,
       (row_number() OVER (
            PARTITION BY month_label ORDER BY payment_count DESC, size_btc DESC))::INT AS rank,
       size_btc, payment_count,
       payment_count / sum(payment_count) OVER (PARTITION BY month_label) AS month_share
FROM sizes
QUALIFY rank <= 3
