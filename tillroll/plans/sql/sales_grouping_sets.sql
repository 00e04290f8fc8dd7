SELECT the_year, location_id, the_weekday, sum(money)::DOUBLE AS amount,
       grouping(the_year, location_id, the_weekday)::INTEGER AS gid
FROM sales
GROUP BY GROUPING SETS ((the_year), (location_id), (the_year, the_weekday))
