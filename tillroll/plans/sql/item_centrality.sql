WITH RECURSIVE links AS MATERIALIZED (
    SELECT origin, goal, baskets / sum(baskets) OVER (PARTITION BY origin) AS part,
           count(DISTINCT origin) OVER () AS n
    FROM (
        SELECT unnest([item_a, item_b]) AS origin, unnest([item_b, item_a]) AS goal, baskets
        FROM item_pairs
        WHERE baskets >= 3
    )
),
scores AS (
    SELECT 0 AS step, origin AS item_id, count(*) AS links, 1 / n AS score
    FROM links
    GROUP BY origin, n
    UNION ALL
    SELECT step + 1, goal, count(*), 0.15::DOUBLE / n + 0.85 * sum(score * part)
    FROM scores JOIN links ON origin = item_id
    WHERE step < 20
    GROUP BY step, goal, n
)
SELECT item_id, links, score FROM scores WHERE step = 20
