SELECT tx_hash, donation_btc, address, count(*) AS combination_count
FROM (SELECT tx_hash, donation_btc, unnest(addresses) AS address FROM $donation_source_addresses)
GROUP BY ALL
