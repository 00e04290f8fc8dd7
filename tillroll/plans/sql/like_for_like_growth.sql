WITH months AS (
    SELECT location_id, yearmonth, sum(money) AS total FROM sales GROUP BY ALL
)
SELECT m.yearmonth, count(*) AS locations, sum(m.total)::DOUBLE AS amount,
       sum(p.total)::DOUBLE AS prior_amount,
       sum(m.total - p.total)::DOUBLE / nullif(sum(p.total), 0) AS growth
FROM months m
JOIN months p ON p.location_id = m.location_id AND p.yearmonth = m.yearmonth::BIGINT - 100
GROUP BY m.yearmonth
