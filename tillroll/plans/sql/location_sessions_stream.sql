WITH gaps AS (
    SELECT *, sent_at > lag(sent_at) OVER w + INTERVAL 30 MINUTE AS opens
    FROM timely_headers
    WHERE location_id IS NOT NULL
    WINDOW w AS (PARTITION BY location_id ORDER BY sent_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY sent_at) AS spell
    FROM gaps
)
SELECT location_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       count(*) AS messages
FROM numbered
GROUP BY location_id, spell
