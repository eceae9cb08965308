WITH incoming AS (
    SELECT DISTINCT ON (tx_hash, n) tx_hash, n, value_btc, address
    FROM vout_lines ORDER BY arrived_at DESC, line_id DESC),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM outputs)
SELECT *, 'inserted' AS outcome FROM changed ANTI JOIN outputs USING (tx_hash, n)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN outputs USING (tx_hash, n)
UNION ALL
SELECT *, 'unchanged' FROM outputs ANTI JOIN changed USING (tx_hash, n)
