SELECT the_year, yearmonth, sum(money)::DOUBLE AS amount,
       (sum(sum(money)) OVER (PARTITION BY the_year ORDER BY yearmonth))::DOUBLE AS amount_ytd
FROM sales
GROUP BY the_year, yearmonth
