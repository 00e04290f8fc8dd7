WITH items AS (
    SELECT item_id, the_year::BIGINT AS y, sum(quantity) AS q, sum(money) AS a
    FROM sold
    GROUP BY ALL
)
SELECT y::INTEGER AS the_year,
       coalesce(sum((q1 - q0) * a0::DOUBLE / q0), 0) AS volume_effect,
       coalesce(sum(a1 - q1 * a0::DOUBLE / q0), 0) AS price_effect,
       coalesce(sum(a1) FILTER (q0 IS NULL), 0)::DOUBLE AS new_amount,
       coalesce(sum(a0) FILTER (q1 IS NULL), 0)::DOUBLE AS lost_amount,
       (sum(a1) - sum(a0))::DOUBLE AS amount_change
FROM (SELECT item_id, y, q AS q1, a AS a1 FROM items)
FULL JOIN (SELECT item_id, y + 1 AS y, q AS q0, a AS a0 FROM items) USING (item_id, y)
GROUP BY y
HAVING count(q1) > 0 AND count(q0) > 0
