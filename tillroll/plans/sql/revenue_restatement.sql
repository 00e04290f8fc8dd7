WITH signed AS (
    SELECT yearmonth, 1 AS sign, quantity, money FROM corrected_sales
    UNION ALL SELECT yearmonth, -1, quantity, money FROM sales
)
SELECT yearmonth, sum(sign)::BIGINT AS lines_change, sum(sign * quantity)::BIGINT AS units_change,
       sum(sign * money)::DOUBLE AS amount_change
FROM signed
GROUP BY yearmonth
HAVING lines_change <> 0 OR units_change <> 0 OR amount_change <> 0
