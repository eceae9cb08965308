WITH blocks AS (
    SELECT block_hash, min(epoch_s) FILTER (epoch_s BETWEEN 1 AND 4294967295) AS block_s,
           count(DISTINCT tx_hash) AS tx_count
    FROM ledger_tx WHERE block_hash IS NOT NULL GROUP BY block_hash),
paid AS (
    SELECT block_hash, sum(value_btc) AS paid_btc
    FROM (SELECT DISTINCT block_hash, tx_hash FROM ledger_tx) JOIN outputs USING (tx_hash)
    GROUP BY block_hash)
SELECT block_hash, block_s, tx_count, coalesce(paid_btc, 0)::DECIMAL(26, 8) AS output_btc,
       block_s - lag(block_s) OVER (ORDER BY block_s NULLS LAST, block_hash) AS gap_s
FROM blocks LEFT JOIN paid USING (block_hash)
