SELECT a.wallet_id AS from_wallet, b.wallet_id AS to_wallet,
       sum(flow_btc) AS flow_btc, count(DISTINCT spending_tx) AS tx_count
FROM flows JOIN wallets a ON a.address = from_address JOIN wallets b ON b.address = to_address
WHERE a.wallet_id <> b.wallet_id
GROUP BY from_wallet, to_wallet
