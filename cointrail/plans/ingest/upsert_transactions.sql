WITH history AS (
    SELECT DISTINCT ON (tx_hash) * FROM ledger_tx
    ORDER BY epoch_s DESC NULLS LAST, block_hash DESC NULLS LAST,
             in_count DESC NULLS LAST, out_count DESC NULLS LAST),
incoming AS (
    SELECT DISTINCT ON (tx_hash) tx_hash, block_hash, epoch_s, in_count, out_count
    FROM tx_lines ORDER BY arrived_at DESC, line_id DESC),
changed AS (SELECT * FROM incoming EXCEPT SELECT * FROM history)
SELECT *, if(tx_hash IN (SELECT tx_hash FROM history), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM history ANTI JOIN changed USING (tx_hash)
