SELECT line_id, spending_tx, prev_tx, prev_n FROM vin_lines
