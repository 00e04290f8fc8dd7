WITH weeks AS (
    SELECT location_id, isoyear(day)::INTEGER AS iso_year, week(day)::INTEGER AS iso_week,
           count(DISTINCT order_number) AS orders, sum(money)::DOUBLE AS amount
    FROM sales
    WHERE location_id IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.amount AS prior_amount
FROM weeks w
LEFT JOIN weeks p
  ON p.location_id = w.location_id AND p.iso_week = w.iso_week AND p.iso_year = w.iso_year - 1
