WITH sorted AS (
    SELECT *,
           CASE WHEN tx_hash IN (SELECT spending_tx FROM inputs WHERE prev_tx IS NULL) THEN 'minted'
                WHEN EXISTS (SELECT 1 FROM spends s
                             WHERE s.spending_tx = o.tx_hash AND s.address = o.address)
                THEN 'returned'
                ELSE 'moved'
           END AS kind
    FROM timed_outputs o)
SELECT month_label, count(DISTINCT tx_hash) AS tx_count, count(*) AS output_count,
       sum(value_btc)::DECIMAL(26, 8) AS output_btc,
       sum(if(kind = 'minted', value_btc, 0))::DECIMAL(26, 8) AS minted_btc,
       sum(if(kind = 'returned', value_btc, 0))::DECIMAL(26, 8) AS returned_btc,
       sum(if(kind = 'moved', value_btc, 0))::DECIMAL(26, 8) AS moved_btc
FROM sorted
GROUP BY month_label
