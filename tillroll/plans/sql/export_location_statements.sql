WITH located AS (
    SELECT * FROM sales WHERE location_id IS NOT NULL
),
records AS (
    SELECT location_id, the_year, 1 AS section, day, order_number, row_num,
           concat_ws(',', date_id, '"' || replace(order_number, '"', '""') || '"', row_num,
                     coalesce('"' || replace(item_id, '"', '""') || '"', ''), quantity, money) AS raw_text
    FROM located
    UNION ALL BY NAME
    SELECT DISTINCT location_id, the_year, 0 AS section,
           'date_id,order_number,row_num,item_id,quantity,amount' AS raw_text
    FROM located
    UNION ALL BY NAME
    SELECT location_id, the_year, 2 AS section,
           concat('TOTAL,,', count(*), ',,', sum(quantity), ',', sum(money)) AS raw_text
    FROM located
    GROUP BY location_id, the_year
)
SELECT location_id, the_year, row_number() OVER (
           PARTITION BY location_id, the_year ORDER BY section, day, order_number, row_num, raw_text
       ) AS record_no, raw_text
FROM records
