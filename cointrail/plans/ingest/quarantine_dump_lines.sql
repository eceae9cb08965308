WITH rejected AS (
    SELECT 'dump_tx' AS dump_name, line_id, raw_line,
           'tx_hash,blockhash,time,tx_in_count,tx_out_count' AS header,
           if(len(f) < 3, 'field_count', 'bad_time') AS fault
    FROM tx_fields ANTI JOIN tx_lines USING (line_id)
    UNION ALL
    SELECT 'dump_vout', line_id, raw_line, 'hash,value,n,publicKey',
           if(len(f) <> 4, 'field_count', if(value_btc IS NULL, 'bad_amount', 'bad_index'))
    FROM vout_fields ANTI JOIN vout_lines USING (line_id)
    UNION ALL
    SELECT 'dump_vin', line_id, raw_line, 'txid,tx_hash,vout',
           if(len(f) <> 3, 'field_count', 'bad_index')
    FROM vin_fields ANTI JOIN vin_lines USING (line_id))
SELECT dump_name, line_id,
       CASE raw_line WHEN '' THEN 'blank' WHEN header THEN 'header' ELSE fault END AS reason,
       raw_line
FROM rejected
