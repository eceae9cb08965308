SELECT DISTINCT ON (o.tx_hash, o.n)
       o.*, c.epoch_s AS created_s, coalesce(c.month_label, 'unknown') AS month_label,
       spending_tx, s.epoch_s AS spent_s
FROM outputs o
LEFT JOIN times c ON c.tx_hash = o.tx_hash
LEFT JOIN inputs ON prev_tx = o.tx_hash AND prev_n = o.n
LEFT JOIN times s ON s.tx_hash = spending_tx
ORDER BY spent_s NULLS LAST, spending_tx
