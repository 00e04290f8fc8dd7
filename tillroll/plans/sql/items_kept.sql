SELECT item_id FROM sales WHERE the_year = 2023 AND item_id IS NOT NULL
INTERSECT
SELECT item_id FROM sales WHERE the_year = 2024
