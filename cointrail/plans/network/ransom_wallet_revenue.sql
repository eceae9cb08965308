WITH members AS (
    SELECT *, address IN (SELECT address FROM watchlist WHERE category = 'ransom') AS is_known
    FROM wallets),
own AS (SELECT spending_tx AS tx_hash, wallet_id FROM spends JOIN wallets USING (address)),
revenue AS (
    SELECT wallet_id, count(*) AS payments, sum(value_btc) AS paid,
           sum(value_btc) FILTER (is_known) AS paid_to_known
    FROM outputs JOIN members USING (address) ANTI JOIN own USING (tx_hash, wallet_id)
    GROUP BY wallet_id)
SELECT wallet_id, wallet_size, count(*) AS known_count, coalesce(payments, 0) AS payment_count,
       coalesce(paid, 0)::DECIMAL(26, 8) AS revenue_btc,
       coalesce(paid_to_known, 0)::DECIMAL(26, 8) AS known_revenue_btc
FROM members LEFT JOIN revenue USING (wallet_id)
WHERE is_known
GROUP BY ALL
