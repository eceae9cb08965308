SELECT address, wallet_id, wallet_size FROM wallets
