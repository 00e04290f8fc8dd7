SELECT the_year, item_id, sum(quantity)::BIGINT AS units, sum(money)::DOUBLE AS amount
FROM sales
GROUP BY ALL
