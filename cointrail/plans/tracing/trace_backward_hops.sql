WITH RECURSIVE reached(tx_hash, n, hop) AS (
    SELECT s.tx_hash, s.n, 1
    FROM outputs t JOIN spends s ON s.spending_tx = t.tx_hash
    WHERE t.address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
    UNION
    SELECT s.tx_hash, s.n, hop + 1
    FROM reached r JOIN spends s ON s.spending_tx = r.tx_hash WHERE hop < 6)
SELECT address, min(hop) AS first_hop, count(*) AS output_count,
       sum(value_btc)::DECIMAL(26, 8) AS spent_btc
FROM (SELECT tx_hash, n, min(hop) AS hop FROM reached GROUP BY ALL) JOIN outputs USING (tx_hash, n)
WHERE address IS NOT NULL
GROUP BY address
