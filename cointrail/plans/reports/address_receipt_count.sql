SELECT count(*) AS receipt_count
FROM raw_vout_lines
WHERE address = '{1RansomPurse0Hy3BfT6dJu5GaE2nWq8r}'
