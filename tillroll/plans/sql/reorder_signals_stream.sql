WITH running AS (
    SELECT *, (sum(quantity) OVER w)::BIGINT AS running_units
    FROM (SELECT DISTINCT * FROM line_feed WHERE item_id IS NOT NULL)
    WINDOW w AS (PARTITION BY item_id ORDER BY received_at, message_id)
)
SELECT message_id, item_id, running_units,
       running_units // 50 - greatest(max(running_units) OVER earlier, 0) // 50 AS packs
FROM running
WINDOW earlier AS (
    PARTITION BY item_id ORDER BY received_at, message_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY packs > 0
