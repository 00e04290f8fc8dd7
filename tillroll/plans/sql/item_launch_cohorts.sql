WITH launches AS (
    SELECT item_id, year(min(day))::INTEGER AS launch_year,
           quarter(min(day))::INTEGER AS launch_quarter,
           count(*) OVER (PARTITION BY date_trunc('quarter', min(day))) AS cohort_items
    FROM sold
    GROUP BY item_id
)
SELECT launch_year, launch_quarter,
       ((year(day) - launch_year) * 4 + quarter(day) - launch_quarter)::INTEGER AS age,
       cohort_items, count(DISTINCT item_id) AS active_items, sum(money)::DOUBLE AS amount
FROM sold JOIN launches USING (item_id)
GROUP BY ALL
