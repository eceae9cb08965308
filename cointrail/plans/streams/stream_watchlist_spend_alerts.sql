SELECT target, tx_hash, n, value_btc, spending_tx,
       min(greatest(o.arrived_at, i.arrived_at)) AS alerted_at
FROM targets
JOIN vout_lines o ON address = target
JOIN vin_lines i ON prev_tx = tx_hash AND prev_n = n
WHERE abs(epoch_us(o.arrived_at) - epoch_us(i.arrived_at)) <= 2592000000000
GROUP BY ALL
