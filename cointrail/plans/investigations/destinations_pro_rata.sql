WITH shares AS (
    SELECT spending_tx, sum(value_btc) / spent_btc AS share
    FROM spends JOIN spent_totals USING (spending_tx)
    WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}' AND spent_btc > 0
    GROUP BY spending_tx, spent_btc)
SELECT address, sum(value_btc)::DECIMAL(26, 8) AS received_btc,
       sum(value_btc * share) AS ransom_btc, count(DISTINCT tx_hash) AS tx_count
FROM outputs JOIN shares ON spending_tx = tx_hash
WHERE address IS NOT NULL
GROUP BY address
