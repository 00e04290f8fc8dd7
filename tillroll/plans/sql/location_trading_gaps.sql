WITH steps AS (
    SELECT location_id, day, lag(day) OVER (PARTITION BY location_id ORDER BY day) AS earlier
    FROM (SELECT DISTINCT location_id, day FROM dated_orders)
)
SELECT location_id, (earlier + 1)::VARCHAR AS first_date, (day - 1)::VARCHAR AS last_date,
       (day - earlier - 1)::INTEGER AS gap_days
FROM steps
WHERE gap_days >= 7
