SELECT t.tx_date AS spend_date, count(*) AS spend_count,
       sum(value_btc)::DECIMAL(26, 8) AS spent_btc,
       sum(value_btc * (greatest(t.epoch_s - c.epoch_s, 0) / 86400)) AS coin_days,
       coin_days / nullif(sum(value_btc), 0) AS mean_age_days
FROM spends s JOIN times c ON c.tx_hash = s.tx_hash JOIN times t ON t.tx_hash = s.spending_tx
GROUP BY t.tx_date
