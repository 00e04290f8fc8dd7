WITH h AS (
    SELECT *, count(order_number) OVER (PARTITION BY order_number) AS copies,
           day IN (SELECT day FROM calendar) AS on_calendar,
           order_number IN (SELECT order_number FROM order_lines) AS has_line
    FROM headers
),
l AS (
    SELECT *, count(order_number) OVER (PARTITION BY order_number, row_num) AS copies,
           order_number IN (SELECT order_number FROM order_headers) AS has_header,
           amount - price * quantity AS difference
    FROM order_lines
),
c AS (SELECT count(day) OVER (PARTITION BY day) AS copies FROM calendar)
SELECT 'header_null_key' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (order_number IS NULL) AS rows_failed FROM h
UNION ALL SELECT 'header_repeated_key', count(*), count(*) FILTER (copies > 1) FROM h
UNION ALL SELECT 'header_bad_date', count(*), count(*) FILTER (day IS NULL) FROM h
UNION ALL SELECT 'header_off_calendar', count(*), count(day) FILTER (on_calendar IS NOT TRUE) FROM h
UNION ALL SELECT 'header_without_lines', count(*), count(*) FILTER (has_line IS NOT TRUE) FROM h
UNION ALL SELECT 'line_null_item', count(*), count(*) FILTER (item_id IS NULL) FROM l
UNION ALL SELECT 'line_repeated_key', count(*), count(*) FILTER (copies > 1) FROM l
UNION ALL SELECT 'line_without_header', count(*), count(*) FILTER (has_header IS NOT TRUE) FROM l
UNION ALL SELECT 'line_amount_mismatch', count(*),
                 count(*) FILTER (abs(difference) > 0.2::DOUBLE OR NOT isfinite(difference)) FROM l
UNION ALL SELECT 'calendar_repeated_day', count(*), count(*) FILTER (copies > 1) FROM c
