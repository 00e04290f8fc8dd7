WITH sound_headers AS (
    SELECT *
    FROM (SELECT DISTINCT order_number, location_id, day FROM headers WHERE day IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY order_number) = 1
),
sound_lines AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_lines)
    QUALIFY count(*) OVER (PARTITION BY order_number, row_num) = 1
)
SELECT l.*, location_id, day::VARCHAR AS date_id
FROM sound_lines l JOIN sound_headers USING (order_number)
