SELECT spending_tx, prev_tx, prev_n,
       if(bool_or(arrived_at IS NULL), NULL, min(arrived_at)) AS added_at
FROM (SELECT * FROM inputs UNION ALL BY NAME SELECT * FROM vin_lines)
GROUP BY spending_tx, prev_tx, prev_n
