WITH winners AS (
    SELECT * FROM header_changes WHERE order_number IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_number ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_number, location_id, date_id, change_id FROM winners WHERE NOT cancelled
UNION ALL
SELECT *, NULL FROM order_headers ANTI JOIN winners USING (order_number)
