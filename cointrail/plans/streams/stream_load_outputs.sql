SELECT DISTINCT ON (tx_hash, n) tx_hash, n, value_btc, address, line_id, arrived_at
FROM vout_lines
ORDER BY arrived_at, line_id
