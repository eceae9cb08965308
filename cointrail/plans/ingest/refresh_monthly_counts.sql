WITH incoming AS (
    SELECT DISTINCT ON (tx_hash)
           tx_hash, strftime(make_timestamp(epoch_s * 1000000), '%Y-%m') AS month_label
    FROM tx_lines WHERE epoch_s BETWEEN 1 AND 4294967295
    ORDER BY arrived_at DESC, line_id DESC),
counted AS (
    SELECT month_label, 'before' AS phase FROM times
    UNION ALL
    SELECT coalesce(i.month_label, t.month_label), 'after'
    FROM times t FULL JOIN incoming i USING (tx_hash))
SELECT month_label,
       count(*) FILTER (phase = 'before') AS count_before,
       count(*) FILTER (phase = 'after') AS count_after
FROM counted
GROUP BY month_label
