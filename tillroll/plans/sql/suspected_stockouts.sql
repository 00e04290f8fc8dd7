WITH daily AS (
    SELECT location_id, item_id, day, count(*) AS lines
    FROM sold
    WHERE location_id IS NOT NULL
    GROUP BY ALL
),
trade AS (
    SELECT location_id, day, sum(lines) AS today,
           sum(sum(lines)) OVER (PARTITION BY location_id ORDER BY day) AS so_far
    FROM daily
    GROUP BY location_id, day
),
pauses AS (
    SELECT location_id, item_id,
           (lag(day) OVER in_order + 1)::VARCHAR AS first_date, (day - 1)::VARCHAR AS last_date,
           (so_far - today - lag(so_far) OVER in_order)::BIGINT AS location_lines,
           sum(lines) OVER shelf AS own_lines,
           max(so_far) OVER shelf - min(so_far - today) OVER shelf AS all_lines
    FROM daily JOIN trade USING (location_id, day)
    WINDOW shelf AS (PARTITION BY location_id, item_id),
           in_order AS (PARTITION BY location_id, item_id ORDER BY day)
)
SELECT location_id, item_id, first_date, last_date, location_lines,
       location_lines * own_lines / all_lines AS expected_lines
FROM pauses
WHERE location_lines * own_lines >= 10 * all_lines
