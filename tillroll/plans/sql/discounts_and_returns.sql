SELECT the_year, location_id,
       sum(if(quantity > 0, unit_money * quantity, 0))::DOUBLE AS gross,
       sum(if(quantity > 0, unit_money * quantity - money, 0))::DOUBLE AS discount,
       sum(if(quantity < 0, -money, 0))::DOUBLE AS refunds,
       sum(money)::DOUBLE AS net,
       -sum(least(quantity, 0)) / nullif(sum(greatest(quantity, 0)), 0) AS return_rate
FROM sales
GROUP BY ALL
