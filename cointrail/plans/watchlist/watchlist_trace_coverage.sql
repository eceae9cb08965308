WITH traced AS (
    SELECT address, value_btc,
           o.tx_hash IN (SELECT spending_tx FROM spends) AS is_funded,
           EXISTS (SELECT 1 FROM inputs JOIN outputs d ON d.tx_hash = spending_tx
                   WHERE prev_tx = o.tx_hash AND prev_n = o.n) AS goes_on,
           NOT EXISTS (SELECT 1 FROM inputs WHERE prev_tx = o.tx_hash AND prev_n = o.n) AS is_held
    FROM outputs o)
SELECT target, count(value_btc) AS receipt_count,
       coalesce(sum(value_btc), 0)::DECIMAL(26, 8) AS received_btc,
       count(*) FILTER (is_funded) AS backward_count,
       sum(if(is_funded, value_btc, 0))::DECIMAL(26, 8) AS backward_btc,
       count(*) FILTER (goes_on) AS forward_count,
       sum(if(goes_on, value_btc, 0))::DECIMAL(26, 8) AS forward_btc,
       count(*) FILTER (is_held) AS unspent_count,
       sum(if(is_held, value_btc, 0))::DECIMAL(26, 8) AS unspent_btc
FROM targets LEFT JOIN traced ON address = target
GROUP BY target
