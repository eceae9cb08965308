SELECT spending_tx, prev_tx, prev_n,
       CASE WHEN prev_tx IS NULL THEN 'minted' WHEN tx_hash IS NULL THEN 'missing'
            ELSE 'resolved' END AS status,
       value_btc, address
FROM inputs LEFT JOIN outputs ON tx_hash = prev_tx AND n = prev_n
