WITH prices AS (
    SELECT item_id, yearmonth, sum(money)::DOUBLE / sum(quantity) AS p,
           dense_rank() OVER (ORDER BY yearmonth) AS month_no
    FROM sold
    GROUP BY item_id, yearmonth
    HAVING sum(money) > 0
),
links AS (
    SELECT m.yearmonth, count(e.p) AS matched_items, coalesce(geomean(m.p / e.p), 1) AS link
    FROM prices m
    LEFT JOIN prices e ON e.item_id = m.item_id AND e.month_no = m.month_no - 1
    GROUP BY m.yearmonth
)
SELECT *, 100 * product(link) OVER (ORDER BY yearmonth) AS price_index FROM links
