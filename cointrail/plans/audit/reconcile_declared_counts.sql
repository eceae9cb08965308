WITH hashes AS (
    SELECT tx_hash FROM ledger_tx UNION SELECT tx_hash FROM outputs
    UNION SELECT spending_tx FROM inputs),
counted AS (
    SELECT h.tx_hash, d.tx_hash IS NULL AS unlisted,
           in_count AS declared_in, out_count AS declared_out,
           (SELECT count(*) FROM inputs WHERE spending_tx = h.tx_hash) AS found_in,
           (SELECT count(*) FROM outputs o WHERE o.tx_hash = h.tx_hash) AS found_out
    FROM hashes h LEFT JOIN declared d ON d.tx_hash = h.tx_hash)
SELECT tx_hash,
       CASE WHEN unlisted THEN 'no_transaction_row'
            WHEN declared_in IS NULL OR declared_out IS NULL THEN 'undeclared'
            WHEN declared_in <> found_in OR declared_out <> found_out THEN 'mismatch'
       END AS problem,
       declared_in, declared_out, found_in, found_out
FROM counted
WHERE problem IS NOT NULL
