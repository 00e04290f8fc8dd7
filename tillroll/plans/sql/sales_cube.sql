SELECT location_id, the_year, sum(money)::DOUBLE AS amount,
       grouping(location_id, the_year)::INTEGER AS gid
FROM sales
GROUP BY CUBE (location_id, the_year)
HAVING count(*) > 0
