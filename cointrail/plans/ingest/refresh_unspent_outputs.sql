WITH known AS (
    SELECT DISTINCT ON (tx_hash, n) tx_hash, n, value_btc, address
    FROM (SELECT * FROM outputs UNION ALL BY NAME SELECT * FROM vout_lines)
    ORDER BY arrived_at DESC NULLS LAST, line_id DESC),
spent AS (SELECT prev_tx, prev_n FROM inputs UNION SELECT prev_tx, prev_n FROM vin_lines)
SELECT * FROM known ANTI JOIN spent ON prev_tx = tx_hash AND prev_n = n
