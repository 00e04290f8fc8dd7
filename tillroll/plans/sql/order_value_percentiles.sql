WITH ranked AS (
    SELECT the_year, location_id, sum(money)::DOUBLE AS worth,
           row_number() OVER (PARTITION BY the_year, location_id ORDER BY sum(money)) AS place,
           count(*) OVER (PARTITION BY the_year, location_id) AS n
    FROM sales
    GROUP BY the_year, location_id, order_number
)
SELECT the_year, location_id, count(*) AS orders,
       min(worth) FILTER (place = (n * 50 + 99) // 100) AS p50,
       min(worth) FILTER (place = (n * 90 + 99) // 100) AS p90,
       min(worth) FILTER (place = (n * 99 + 99) // 100) AS p99
FROM ranked
GROUP BY ALL
