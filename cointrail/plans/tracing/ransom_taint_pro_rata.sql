WITH RECURSIVE shares(step, tx_hash, n, share) AS (
    SELECT 0, tx_hash, n, if(address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}', 1, 0)::DOUBLE
    FROM outputs
    UNION ALL
    SELECT step + 1, o.tx_hash, o.n,
           if(address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}', 1, coalesce(mean_share, 0))
    FROM shares JOIN outputs o USING (tx_hash, n)
    LEFT JOIN (SELECT spending_tx, sum(value_btc * share) / sum(value_btc) AS mean_share
               FROM shares JOIN spends USING (tx_hash, n)
               GROUP BY spending_tx HAVING sum(value_btc) > 0) ON spending_tx = o.tx_hash
    WHERE step < 10)
SELECT o.address, sum(o.value_btc * share) AS tainted_btc,
       coalesce(sum(u.value_btc * share), 0) AS held_btc
FROM shares JOIN outputs o USING (tx_hash, n) LEFT JOIN unspent u USING (tx_hash, n)
WHERE step = 10 AND o.address IS NOT NULL
GROUP BY o.address
HAVING tainted_btc > 0
