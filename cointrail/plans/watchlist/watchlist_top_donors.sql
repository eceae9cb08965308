WITH credits AS (
    SELECT target, s.address,
           unnest(['input_value', 'donation_value']) AS basis,
           unnest([s.value_btc, t.value_btc]) AS credit
    FROM targets
    JOIN ledger_vout t ON t.address = target
    JOIN ledger_vin ON spending_tx = t.tx_hash
    JOIN ledger_vout s ON s.tx_hash = prev_tx AND s.n = prev_n
    WHERE s.address IS NOT NULL)
SELECT target, basis,
       (row_number() OVER (
            PARTITION BY target, basis ORDER BY sum(credit) DESC, address))::INT AS rank,
       address, sum(credit)::DECIMAL(26, 8) AS total_btc
FROM credits
GROUP BY target, basis, address
QUALIFY rank <= 10
