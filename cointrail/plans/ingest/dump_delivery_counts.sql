WITH lines AS (
    SELECT 'dump_tx' AS dump_name, * FROM dump_tx
    UNION ALL SELECT 'dump_vout', * FROM dump_vout
    UNION ALL SELECT 'dump_vin', * FROM dump_vin)
SELECT dump_name, arrived_at, count(*) AS line_count, count(reason) AS rejected_count
FROM lines LEFT JOIN $quarantine_dump_lines USING (dump_name, line_id)
GROUP BY dump_name, arrived_at
