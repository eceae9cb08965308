SELECT coalesce(category, 'untagged') AS category, count(*) AS address_count,
       sum(tainted_btc) AS tainted_btc, sum(held_btc) AS held_btc
FROM $ransom_taint_pro_rata LEFT JOIN categories USING (address)
GROUP BY ALL
