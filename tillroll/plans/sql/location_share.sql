SELECT the_year, location_id, sum(money)::DOUBLE AS amount,
       sum(money)::DOUBLE / nullif(sum(sum(money)) OVER (PARTITION BY the_year), 0) AS share
FROM sales
GROUP BY the_year, location_id
