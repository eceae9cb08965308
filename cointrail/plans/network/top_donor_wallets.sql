WITH owners AS (
    SELECT DISTINCT spending_tx, wallet_id, wallet_size FROM spends JOIN wallets USING (address))
SELECT (row_number() OVER (ORDER BY sum(value_btc) DESC, wallet_id))::INT AS rank,
       wallet_id, wallet_size, count(DISTINCT tx_hash) AS tx_count,
       sum(value_btc)::DECIMAL(26, 8) AS donated_btc
FROM outputs JOIN owners ON spending_tx = tx_hash
WHERE address = '{1DonationDesk0Xk7Qm2VxR9pLw4ZsN8c}'
GROUP BY wallet_id, wallet_size
QUALIFY rank <= 10
