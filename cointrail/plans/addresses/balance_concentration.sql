WITH placed AS (
    SELECT sum(value_btc) AS balance, count(*) OVER () AS holders,
           row_number() OVER (ORDER BY sum(value_btc) DESC, address) AS place
    FROM unspent WHERE address IS NOT NULL GROUP BY address HAVING sum(value_btc) > 0)
SELECT ((100 * place + holders - 1) // holders)::INT AS percentile_no, count(*) AS address_count,
       sum(balance)::DECIMAL(26, 8) AS balance_btc, min(balance)::DECIMAL(26, 8) AS least_btc,
       sum(sum(balance)) OVER (ORDER BY min(place)) / sum(sum(balance)) OVER () AS running_share
FROM placed
GROUP BY percentile_no
