WITH months AS (
    SELECT yearmonth, sum(money) AS total, lag(sum(money)) OVER (ORDER BY yearmonth) AS earlier
    FROM sales
    GROUP BY yearmonth
)
SELECT yearmonth, total::DOUBLE AS amount, (total - earlier)::DOUBLE / nullif(earlier, 0) AS growth
FROM months
