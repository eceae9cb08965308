WITH tested AS (
    SELECT *,
           count(*) OVER (PARTITION BY tx_hash) AS output_count,
           count(address) OVER (PARTITION BY address) = 1 AS is_single_use,
           EXISTS (SELECT 1 FROM spends s
                   WHERE s.spending_tx = o.tx_hash AND s.address = o.address) AS is_same
    FROM outputs o),
counted AS (
    SELECT *,
           count(*) FILTER (is_same) OVER (PARTITION BY tx_hash) AS same_count,
           count(*) FILTER (is_single_use) OVER (PARTITION BY tx_hash) AS single_use_count
    FROM tested WHERE output_count >= 2 AND tx_hash IN (SELECT spending_tx FROM spends))
SELECT tx_hash, n, address, value_btc, if(is_same, 'same_address', 'single_use') AS reason
FROM counted
WHERE (same_count = 1 AND is_same) OR (same_count = 0 AND single_use_count = 1 AND is_single_use)
