SELECT the_year, location_id, if(the_year < 2023, 'archive', 'fact') AS held_in,
       if(the_year < 2023, count(DISTINCT [item_id]), count(*)) AS stored_rows,
       count(*) AS lines, sum(quantity)::BIGINT AS units, sum(money)::DOUBLE AS amount
FROM sales
GROUP BY the_year, location_id
