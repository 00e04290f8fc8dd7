WITH weekly AS (
    SELECT item_id, date_trunc('week', day)::DATE AS monday, sum(quantity)::DOUBLE AS q
    FROM sold
    GROUP BY ALL
),
steps AS (
    SELECT *, coalesce((monday - lag(monday) OVER w) / 7, 1) AS gap
    FROM weekly
    WINDOW w AS (PARTITION BY item_id ORDER BY monday)
),
smoothed AS (
    SELECT item_id, count(*)::INTEGER AS sale_weeks,
           list_reduce(list(q ORDER BY monday), lambda s, x: 0.9 * s + 0.1 * x) AS demand_size,
           list_reduce(list(gap ORDER BY monday), lambda s, x: 0.9 * s + 0.1 * x) AS demand_interval
    FROM steps
    GROUP BY item_id
)
SELECT *, demand_size / demand_interval AS weekly_rate FROM smoothed
