SELECT file_name,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict NOT IN ('skipped', 'accepted')) AS rejected,
       sum(if(verdict = 'accepted', f[6], '0')::DOUBLE::VARCHAR::DECIMAL(38, 2))::DOUBLE AS amount
FROM delivered
WHERE source_table = 'line_csv'
GROUP BY file_name
