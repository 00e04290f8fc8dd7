SELECT location_id, yearmonth, the_period, count(*) AS lines, sum(quantity)::BIGINT AS units,
       sum(if(isfinite(amount), amount, 0)::VARCHAR::DECIMAL(24, 2))::DOUBLE AS amount
FROM matched_messages JOIN calendar USING (day)
GROUP BY ALL
