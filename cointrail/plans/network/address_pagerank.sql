WITH RECURSIVE nodes AS (
    SELECT address, count(*) OVER () AS node_count
    FROM outputs WHERE address IS NOT NULL GROUP BY address),
edges AS (
    SELECT *, count(*) OVER (PARTITION BY sender) AS degree FROM payments WHERE sender <> receiver),
scores(step, address, score) AS (
    SELECT 0, address, 1 / node_count FROM nodes
    UNION ALL
    SELECT step + 1, address,
           0.15 / node_count + 0.85 * (
               coalesce(inflow, 0)
               + sum(if(address IN (SELECT sender FROM edges), 0, score)) OVER () / node_count)
    FROM scores JOIN nodes USING (address)
    LEFT JOIN (SELECT receiver, sum(score / degree) AS inflow
               FROM scores JOIN edges ON sender = address GROUP BY receiver) ON receiver = address
    WHERE step < 10)
SELECT address, score FROM scores WHERE step = 10
