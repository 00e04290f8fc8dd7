SELECT the_year, the_quarter, the_month, sum(money)::DOUBLE AS amount,
       grouping(the_year, the_quarter, the_month)::INTEGER AS gid
FROM sales
GROUP BY ROLLUP (the_year, the_quarter, the_month)
HAVING count(*) > 0
