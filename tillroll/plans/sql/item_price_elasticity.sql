WITH months AS (
    SELECT item_id, sum(quantity) AS q, (sum(money) * 100)::HUGEINT AS cents,
           sum(money)::DOUBLE / sum(quantity) AS p
    FROM sold
    GROUP BY item_id, yearmonth
    HAVING sum(money) > 0
)
SELECT item_id, count(*)::INTEGER AS sale_months,
       if(min(q) = max(q), 0, regr_slope(ln(q), ln(p))) AS elasticity
FROM months
WHERE item_id IN (
    SELECT item_id FROM months high JOIN months low USING (item_id)
    WHERE high.cents * low.q * 100 > low.cents * high.q * 105
)
GROUP BY item_id
HAVING count(*) >= 12
