-- The relations that the other files in this folder build on.
WITH headers AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND date_id NOT LIKE '0000%' THEN TRY_CAST(date_id AS DATE) END AS day
    FROM order_headers
),
calendar AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND date_id NOT LIKE '0000%' THEN TRY_CAST(date_id AS DATE) END AS day
    FROM calendar_days
),
-- The cast through text judges half a cent on the decimal spelling of a number.
valued_lines AS (
    SELECT *,
           if(isfinite(amount), amount, 0)::VARCHAR::DECIMAL(24, 2) AS money,
           if(isfinite(price), price, 0)::VARCHAR::DECIMAL(24, 2) AS unit_money
    FROM order_lines
),
sales AS (
    SELECT l.*, h.location_id, c.* REPLACE (c.day::VARCHAR AS date_id)
    FROM valued_lines l
    JOIN headers h ON h.order_number = l.order_number
    JOIN calendar c ON c.day = h.day
),
sold AS (
    SELECT * FROM sales WHERE quantity > 0 AND item_id IS NOT NULL
),
corrected_sales AS (
    WITH corrected_lines AS (
        SELECT *, if(isfinite(amount), amount, 0)::VARCHAR::DECIMAL(24, 2) AS money
        FROM (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM line_batches)
        QUALIFY rank() OVER (
            PARTITION BY order_number, row_num ORDER BY batch_no DESC NULLS LAST
        ) = 1
    ),
    corrected_headers AS (
        SELECT *,
               CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    THEN TRY_CAST(date_id AS DATE) END AS day
        FROM (SELECT * FROM order_headers UNION ALL BY NAME SELECT * FROM header_changes)
        QUALIFY rank() OVER (
            PARTITION BY order_number ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1
    )
    SELECT the_year, yearmonth, location_id, order_number, quantity, money
    FROM corrected_lines JOIN corrected_headers USING (order_number) JOIN calendar USING (day)
    WHERE cancelled IS NOT TRUE
),
dated_orders AS (
    SELECT DISTINCT order_number, location_id, day
    FROM headers
    WHERE order_number IS NOT NULL AND location_id IS NOT NULL
      AND day IN (SELECT day FROM calendar)
),
basket_items AS (
    SELECT DISTINCT order_number, item_id
    FROM order_lines
    WHERE quantity > 0 AND order_number IS NOT NULL AND item_id IS NOT NULL
),
item_baskets AS (
    SELECT item_id, count(*) AS baskets FROM basket_items GROUP BY item_id
),
item_pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets
    FROM basket_items a
    JOIN basket_items b ON a.order_number = b.order_number AND a.item_id < b.item_id
    GROUP BY ALL
),
frequent_sets AS (
    WITH RECURSIVE enough AS (
        SELECT greatest(10, (count(DISTINCT order_number) + 4999) // 5000) AS n FROM basket_items
    ),
    occurrences AS (
        SELECT order_number, [item_id] AS item_ids, item_id AS last_item
        FROM basket_items
        QUALIFY count(*) OVER (PARTITION BY item_id) >= (SELECT n FROM enough)
        UNION ALL
        SELECT o.order_number, list_append(o.item_ids, b.item_id), b.item_id
        FROM occurrences o
        JOIN basket_items b ON b.order_number = o.order_number AND b.item_id > o.last_item
        QUALIFY count(*) OVER (PARTITION BY o.item_ids, b.item_id) >= (SELECT n FROM enough)
    )
    SELECT item_ids, count(*) AS baskets FROM occurrences GROUP BY item_ids
),
-- One row per delivered line. A layout has a letter per field: text, date, integer or number.
delivered AS (
    WITH text_lines AS (
        SELECT 'header_csv' AS source_table, 'ttd' AS layout, * FROM header_csv
        UNION ALL SELECT 'line_csv', 'titinn', * FROM line_csv
        UNION ALL SELECT 'calendar_csv', 'diiiiiiiii', * FROM calendar_csv
    ),
    split AS (
        SELECT *, [nullif(trim(part, ' '), '') FOR part IN string_split(raw_text, ',')] AS f
        FROM text_lines
    ),
    checked AS (
        SELECT *, [layout[i] FOR i IN range(1, len(layout) + 1) IF (CASE layout[i]
            WHEN 't' THEN true
            WHEN 'd' THEN regexp_full_match(f[i], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                      AND f[i] NOT LIKE '0000%' AND TRY_CAST(f[i] AS DATE) IS NOT NULL
            WHEN 'i' THEN regexp_full_match(f[i], '[+-]?[0-9]+')
                      AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL
            WHEN 'n' THEN regexp_full_match(f[i], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(TRY_CAST(f[i] AS DOUBLE))
        END) IS NOT TRUE] AS broken
        FROM split
    )
    SELECT source_table, file_name, line_no, raw_text, f,
           CASE WHEN trim(raw_text, ' ') = '' THEN 'skipped'
                WHEN len(f) <> len(layout) THEN 'field_count'
                WHEN list_contains(broken, 'd') THEN 'bad_date'
                WHEN len(broken) > 0 THEN 'bad_number'
                ELSE 'accepted' END AS verdict
    FROM checked
),
delivered_headers AS (
    SELECT f[1] AS order_number, f[2] AS location_id, TRY_CAST(f[3] AS DATE)::VARCHAR AS date_id
    FROM delivered
    WHERE source_table = 'header_csv' AND verdict = 'accepted'
),
delivered_lines AS (
    SELECT f[1] AS order_number, TRY_CAST(f[2] AS INTEGER) AS row_num,
           f[3] AS item_id, TRY_CAST(f[4] AS INTEGER) AS quantity,
           TRY_CAST(f[5] AS DOUBLE) AS price, TRY_CAST(f[6] AS DOUBLE) AS amount
    FROM delivered
    WHERE source_table = 'line_csv' AND verdict = 'accepted'
),
delivered_calendar AS (
    SELECT TRY_CAST(f[1] AS DATE)::VARCHAR AS date_id, n[2] AS yearmonth, n[3] AS the_year,
           n[4] AS the_month, n[5] AS the_day, n[6] AS the_weekday, n[7] AS the_week,
           n[8] AS the_quarter, n[9] AS the_period, n[10] AS half_month
    FROM (SELECT *, [TRY_CAST(part AS INTEGER) FOR part IN f] AS n FROM delivered)
    WHERE source_table = 'calendar_csv' AND verdict = 'accepted'
),
header_messages AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(sent_at) AS delay_us,
           CASE WHEN regexp_full_match(date_id, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND date_id NOT LIKE '0000%' THEN TRY_CAST(date_id AS DATE) END AS day
    FROM header_feed
),
timely_headers AS (
    SELECT * FROM header_messages WHERE abs(delay_us) <= 86400000000
),
timely_lines AS (
    SELECT DISTINCT *
    FROM line_feed
    WHERE abs(epoch_us(received_at) - epoch_us(sent_at)) <= 86400000000
),
matched_messages AS (
    SELECT l.message_id AS line_message_id, h.message_id AS header_message_id, l.order_number,
           row_num, item_id, quantity, price, amount, location_id, date_id, day
    FROM timely_lines l
    JOIN timely_headers h ON h.order_number = l.order_number
     AND abs(epoch_us(h.sent_at) - epoch_us(l.sent_at)) <= 3600000000
)
