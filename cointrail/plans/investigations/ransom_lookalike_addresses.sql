WITH usual AS (
    SELECT value_btc AS usual_btc, min(epoch_s) AS first_s, max(epoch_s) AS last_s
    FROM timed_outputs WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
    GROUP BY value_btc QUALIFY 20 * count(*) >= sum(count(*)) OVER ())
SELECT address, count(usual_btc) AS match_count, sum(usual_btc)::DECIMAL(26, 8) AS match_btc,
       count(*) AS receipt_count, match_count / receipt_count AS match_share
FROM timed_outputs LEFT JOIN usual ON usual_btc = value_btc AND epoch_s BETWEEN first_s AND last_s
WHERE address <> '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
GROUP BY address
HAVING match_count > 0
