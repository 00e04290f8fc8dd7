WITH codes AS (
    SELECT 'location_id' AS code_column, location_id AS spelling FROM order_headers
    UNION ALL SELECT 'item_id', item_id FROM order_lines
),
-- Full-width characters lie 65248 code points above their ASCII twins.
narrowed AS (
    SELECT code_column, spelling, uses,
           array_to_string([if(unicode(c) BETWEEN 65281 AND 65374, chr(unicode(c) % 65248), c)
                            FOR c IN regexp_extract_all(spelling, '[^\s\p{Z}]')], '') AS narrow
    FROM (SELECT *, count(*) AS uses FROM codes WHERE spelling IS NOT NULL GROUP BY ALL)
)
SELECT code_column, spelling, uses,
       first_value(spelling) OVER alike AS usual_spelling,
       first_value(uses) OVER alike AS usual_uses
FROM narrowed
WINDOW alike AS (
    PARTITION BY code_column, upper(narrow) ORDER BY uses DESC, spelling <> upper(narrow), spelling
)
QUALIFY spelling <> usual_spelling
