SELECT first_date, count(*) AS tx_count
FROM (SELECT make_timestamp(epoch_s * 1000000)::DATE - unnest(range(7))::INT AS first_date
      FROM tx_lines
      WHERE epoch_us(arrived_at) - epoch_s * 1000000 BETWEEN 0 AND 259200000000)
GROUP BY first_date
