WITH moves AS (
    SELECT address, tx_hash, value_btc AS credit, 0 AS debit FROM outputs
    UNION ALL
    SELECT address, spending_tx, 0, value_btc FROM spends)
SELECT address, tx_hash, epoch_s,
       sum(credit)::DECIMAL(26, 8) AS credit_btc, sum(debit)::DECIMAL(26, 8) AS debit_btc,
       (sum(sum(credit) - sum(debit)) OVER so_far)::DECIMAL(26, 8) AS balance_btc
FROM moves LEFT JOIN times USING (tx_hash)
WHERE address IS NOT NULL
GROUP BY address, tx_hash, epoch_s
WINDOW so_far AS (PARTITION BY address ORDER BY epoch_s NULLS LAST, tx_hash)
