WITH totals AS (
    SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(back) AS window_start, item_id,
           sum(quantity)::BIGINT AS units
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM timely_lines)
    WHERE quantity > 0 AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER w)::INTEGER AS place, item_id, units
FROM totals
WINDOW w AS (PARTITION BY window_start ORDER BY units DESC, item_id)
QUALIFY place <= 10
