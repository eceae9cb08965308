SELECT tx_hash, n, value_btc, address FROM unspent
