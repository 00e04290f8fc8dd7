WITH daily AS (
    SELECT location_id, day, count(*) AS n, min(day) OVER (PARTITION BY location_id) AS opened
    FROM dated_orders
    GROUP BY location_id, day
),
judged AS (
    SELECT d.location_id, d.day, d.n, coalesce(sum(b.n), 0) AS total,
           coalesce(sum(b.n * b.n), 0) AS squares
    FROM daily d
    LEFT JOIN daily b ON b.location_id = d.location_id AND b.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.day - d.opened >= 28 AND d.n >= 3
    GROUP BY ALL
)
SELECT location_id, day::VARCHAR AS date_id, n AS orders, total / 28 AS baseline_mean,
       sqrt(28 * squares - total * total) / 28 AS baseline_stddev
FROM judged
WHERE 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * (28 * squares - total * total)
