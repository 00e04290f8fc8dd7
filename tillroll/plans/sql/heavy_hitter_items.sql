SELECT the_year, item_id, (sum(count(*)) OVER (PARTITION BY the_year))::BIGINT AS year_lines,
       count(*) AS item_lines
FROM sales
WHERE item_id IS NOT NULL
GROUP BY the_year, item_id
QUALIFY item_lines * 200 >= year_lines
