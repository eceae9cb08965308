SELECT month_label, count(*) AS tx_count, count(fee_btc) / count(*) AS known_share,
       coalesce(sum(fee_btc), 0)::DECIMAL(26, 8) AS fee_btc, max(fee_btc) AS largest_fee_btc
FROM $transaction_fees JOIN times USING (tx_hash)
WHERE status <> 'minted'
GROUP BY month_label
