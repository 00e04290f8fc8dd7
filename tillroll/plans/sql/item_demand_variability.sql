WITH weekly AS (
    SELECT item_id, date_trunc('week', day) AS monday, sum(quantity) AS q FROM sold GROUP BY ALL
),
series AS (
    SELECT item_id, coalesce(q, 0) AS q
    FROM (
        SELECT item_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
        FROM weekly
        GROUP BY item_id
    )
    LEFT JOIN weekly USING (item_id, monday)
)
SELECT item_id, count(*)::INTEGER AS weeks, (count(*) FILTER (q = 0))::INTEGER AS zero_weeks,
       avg(q) AS mean_units, stddev_pop(q) AS stddev_units, stddev_pop(q) / avg(q) AS variation
FROM series
GROUP BY item_id
