-- For benchmark items of at least 13 words.
WITH
document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
),
item_words AS (
    SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) AS item_place
    FROM (SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark)
),
windows AS (
    SELECT doc_id, item_id, place - item_place AS alignment, place, max(place) OVER ahead AS last_place
    FROM document_words JOIN item_words USING (word)
    WINDOW ahead AS (
        PARTITION BY doc_id, item_id, place - item_place
        ORDER BY place RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING
    )
    QUALIFY count(*) OVER ahead >= 11
),
aligned AS (
    SELECT doc_id, max(last_place) - min(place) + 1 AS span
    FROM windows
    GROUP BY doc_id, item_id, alignment
)
SELECT doc_id, count(span) > 0 AS contaminated, count(span) AS n_overlaps,
       coalesce(max(span), 0)::INTEGER AS longest_overlap
FROM documents LEFT JOIN aligned USING (doc_id)
GROUP BY doc_id
