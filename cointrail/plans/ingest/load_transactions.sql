SELECT line_id, tx_hash, block_hash, epoch_s, in_count, out_count FROM tx_lines
