SELECT (row_number() OVER (ORDER BY min(epoch_s)))::INT AS month_no,
       strftime(make_timestamp(epoch_s * 1000000), '%Y %b') AS month_label,
       count(*) AS tx_count
FROM tx_lines
GROUP BY month_label
