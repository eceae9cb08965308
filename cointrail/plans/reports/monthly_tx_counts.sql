SELECT strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month_label, count(*) AS tx_count
FROM tx_lines
GROUP BY month_label
