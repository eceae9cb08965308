SELECT target, d.address, sum(t.value_btc)::DECIMAL(26, 8) AS total_btc,
       count(DISTINCT spending_tx) AS tx_count,
       count(*) OVER (PARTITION BY target) AS destination_count
FROM targets
JOIN ledger_vout t ON t.address = target
JOIN ledger_vin ON prev_tx = t.tx_hash AND prev_n = t.n
JOIN ledger_vout d ON d.tx_hash = spending_tx
WHERE d.address IS NOT NULL
GROUP BY target, d.address
