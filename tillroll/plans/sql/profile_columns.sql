WITH fields AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('order_headers', 'order_lines', 'calendar_days')
),
cells AS (
    SELECT 'order_headers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'order_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'calendar_days', * FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar_days)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT table_name, column_name, if(is_text, cell, NULL) AS text,
           if(NOT is_text AND isfinite(TRY_CAST(cell AS DOUBLE)), TRY_CAST(cell AS DOUBLE) + 0, NULL) AS number,
           coalesce(number, length(text)) AS size
    FROM cells JOIN fields USING (table_name, column_name)
),
ranges AS (
    SELECT table_name, column_name, count(*) AS n, count(size) AS present, min(size) AS min_value,
           list(size ORDER BY size)[(count(size) + 1) // 2] AS median_value, max(size) AS max_value
    FROM typed GROUP BY table_name, column_name
),
commonest AS (
    SELECT table_name, column_name, text, number, count(*) AS uses,
           count(*) OVER (PARTITION BY table_name, column_name) AS different
    FROM typed WHERE size IS NOT NULL GROUP BY table_name, column_name, text, number
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY uses DESC, text, number) = 1
)
SELECT table_name, column_name, coalesce(n, 0) AS row_count, coalesce(n - present, 0) AS missing_count,
       coalesce(different, 0) AS distinct_count, coalesce(uses, 0) AS top_count,
       text AS top_text, number AS top_number, min_value, median_value, max_value
FROM fields
LEFT JOIN ranges USING (table_name, column_name)
LEFT JOIN commonest USING (table_name, column_name)
