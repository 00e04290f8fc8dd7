SELECT the_year, count(DISTINCT item_id) AS item_count FROM sales GROUP BY the_year
