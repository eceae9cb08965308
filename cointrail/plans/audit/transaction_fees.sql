WITH spent AS (
    SELECT spending_tx AS tx_hash, count(*) AS found_in, sum(value_btc) AS spent_btc,
           bool_or(prev_tx IS NULL) AS mints, bool_or(value_btc IS NULL) AS misses
    FROM inputs LEFT JOIN outputs o ON o.tx_hash = prev_tx AND n = prev_n GROUP BY spending_tx),
paid AS (SELECT tx_hash, count(*) AS found_out, sum(value_btc) AS paid_btc FROM outputs GROUP BY 1)
SELECT tx_hash,
       coalesce(spent_btc, 0)::DECIMAL(26, 8) AS input_btc,
       coalesce(paid_btc, 0)::DECIMAL(26, 8) AS output_btc,
       CASE WHEN mints THEN 'minted'
            WHEN misses OR in_count IS DISTINCT FROM coalesce(found_in, 0)
                        OR out_count IS DISTINCT FROM coalesce(found_out, 0) THEN 'incomplete'
            WHEN output_btc > input_btc THEN 'overspent'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', input_btc - output_btc, NULL)::DECIMAL(26, 8) AS fee_btc
FROM declared LEFT JOIN spent USING (tx_hash) LEFT JOIN paid USING (tx_hash)
