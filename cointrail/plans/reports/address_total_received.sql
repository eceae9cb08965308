SELECT 'totalbtc' AS label, sum(value_btc)::DECIMAL(26, 8) AS total_btc
FROM raw_vout_lines
WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
HAVING count(*) > 0
