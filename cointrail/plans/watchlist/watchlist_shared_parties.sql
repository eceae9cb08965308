WITH parties AS (
    SELECT 'funders' AS side, target, sender AS party
    FROM payments JOIN targets ON target = receiver
    UNION ALL
    SELECT 'destinations', target, receiver FROM payments JOIN targets ON target = sender),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY side, target) AS size FROM parties WHERE party <> target)
SELECT side, a.target AS target_a, b.target AS target_b, count(*) AS shared_count,
       a.size - count(*) AS only_a, b.size - count(*) AS only_b,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING (side, party)
WHERE a.target < b.target
GROUP BY side, a.target, b.target, a.size, b.size
