WITH RECURSIVE reached(tx_hash, hop) AS (
    SELECT spending_tx, 1 FROM spends WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
    UNION
    SELECT spending_tx, hop + 1 FROM reached JOIN spends USING (tx_hash) WHERE hop < 6)
SELECT address, min(hop) AS first_hop, count(*) AS output_count,
       sum(value_btc)::DECIMAL(26, 8) AS received_btc
FROM (SELECT tx_hash, min(hop) AS hop FROM reached GROUP BY tx_hash) JOIN outputs USING (tx_hash)
WHERE address IS NOT NULL
GROUP BY address
