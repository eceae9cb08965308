WITH declarations AS (
    SELECT DISTINCT ON (tx_hash) * FROM tx_lines
    WHERE in_count > 0 AND out_count > 0 ORDER BY arrived_at, line_id),
input_arrivals AS (
    SELECT spending_tx AS tx_hash, list(first_at ORDER BY first_at) AS inputs_at
    FROM (SELECT spending_tx, min(arrived_at) AS first_at
          FROM vin_lines GROUP BY spending_tx, prev_tx, prev_n)
    GROUP BY spending_tx),
output_arrivals AS (
    SELECT tx_hash, list(first_at ORDER BY first_at) AS outputs_at
    FROM (SELECT tx_hash, min(arrived_at) AS first_at FROM vout_lines GROUP BY tx_hash, n)
    GROUP BY tx_hash)
SELECT tx_hash,
       coalesce(len(inputs_at), 0) AS inputs_seen, coalesce(len(outputs_at), 0) AS outputs_seen,
       if(inputs_seen >= in_count AND outputs_seen >= out_count,
          greatest(arrived_at, inputs_at[in_count], outputs_at[out_count]), NULL) AS completed_at
FROM declarations LEFT JOIN input_arrivals USING (tx_hash) LEFT JOIN output_arrivals USING (tx_hash)
