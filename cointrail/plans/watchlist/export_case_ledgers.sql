WITH receipts AS (
    SELECT DISTINCT coalesce(case_name, 'unnamed') AS case_name, tx_hash, n
    FROM watchlist JOIN outputs USING (address)
),
reasons AS (
    SELECT case_name, tx_hash, 'pays' AS why FROM receipts
    UNION SELECT case_name, spending_tx, 'spends' FROM receipts JOIN inputs ON (prev_tx, prev_n) = (tx_hash, n)
    UNION SELECT case_name, prev_tx, 'parent' FROM receipts JOIN inputs ON spending_tx = tx_hash
    WHERE prev_tx IS NOT NULL
)
SELECT case_name, tx_hash,
       bool_or(why = 'pays') AS pays_target, bool_or(why = 'spends') AS spends_target,
       bool_or(why = 'parent') AS is_parent,
       (SELECT count(*) FROM ledger_tx WHERE tx_hash = reasons.tx_hash) AS tx_rows,
       (SELECT count(*) FROM ledger_vout WHERE tx_hash = reasons.tx_hash) AS output_rows,
       (SELECT count(*) FROM ledger_vin WHERE spending_tx = reasons.tx_hash) AS input_rows
FROM reasons
GROUP BY case_name, tx_hash
