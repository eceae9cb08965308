SELECT target, month_label, count(*) AS receipt_count, count(DISTINCT tx_hash) AS tx_count,
       sum(value_btc)::DECIMAL(26, 8) AS received_btc, max(value_btc) AS largest_btc,
       (sum(sum(value_btc)) OVER (
            PARTITION BY target ORDER BY month_label))::DECIMAL(26, 8) AS running_btc
FROM timed_outputs JOIN targets ON target = address
GROUP BY target, month_label
