SELECT i.*, 'missing_output' AS problem
FROM inputs i ANTI JOIN outputs ON tx_hash = prev_tx AND n = prev_n
WHERE prev_tx IS NOT NULL
UNION ALL
SELECT i.*, 'double_spend'
FROM inputs i
SEMI JOIN inputs j
  ON j.prev_tx = i.prev_tx AND j.prev_n = i.prev_n AND j.spending_tx <> i.spending_tx
UNION ALL
SELECT i.*, 'before_creation'
FROM inputs i JOIN times s ON s.tx_hash = spending_tx JOIN times p ON p.tx_hash = prev_tx
WHERE s.epoch_s < p.epoch_s
