WITH openings AS (
    SELECT * FROM header_changes WHERE order_number IS NOT NULL
    WINDOW w AS (PARTITION BY order_number ORDER BY changed_at, change_id)
    QUALIFY cancelled IS DISTINCT FROM lag(cancelled) OVER w
         OR location_id IS DISTINCT FROM lag(location_id) OVER w
         OR date_id IS DISTINCT FROM lag(date_id) OVER w
)
SELECT change_id, order_number, location_id, date_id, cancelled,
       (row_number() OVER v)::INTEGER AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER v AS valid_to
FROM openings
WINDOW v AS (PARTITION BY order_number ORDER BY changed_at, change_id)
