WITH loaded AS (
    SELECT source_table, file_name,
           CASE source_table
               WHEN 'header_csv' THEN [f[1], f[2], f[3]::DATE::VARCHAR]
               WHEN 'line_csv' THEN [f[1], f[3]] || [(f[i]::DOUBLE + 0)::VARCHAR FOR i IN [2, 4, 5, 6]]
               ELSE [f[1]::DATE::VARCHAR] || [n::INTEGER::VARCHAR FOR n IN f[2:]]
           END AS fields
    FROM delivered
    WHERE verdict = 'accepted'
),
traced AS (
    SELECT source_table, file_name,
           min(file_name) OVER (PARTITION BY source_table, fields) AS first_file_name
    FROM loaded
)
SELECT *, count(*) AS repeated_lines FROM traced WHERE file_name <> first_file_name GROUP BY ALL
