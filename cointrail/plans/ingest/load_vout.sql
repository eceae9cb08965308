SELECT line_id, tx_hash, value_btc, n, address FROM vout_lines
