WITH delays AS (
    SELECT location_id, count(*) AS messages,
           list(floor(delay_us / 1000000)::BIGINT ORDER BY delay_us) AS seconds
    FROM header_messages
    GROUP BY location_id
)
SELECT location_id, messages,
       seconds[(messages * 5 + 99) // 100] AS p5_seconds,
       seconds[(messages * 50 + 99) // 100] AS p50_seconds,
       seconds[(messages * 99 + 99) // 100] AS p99_seconds
FROM delays
