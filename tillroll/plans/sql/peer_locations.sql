WITH assortments AS (
    SELECT location_id, item_id, count(*) OVER (PARTITION BY location_id) AS n
    FROM (SELECT DISTINCT location_id, item_id FROM sold)
),
pairs AS (
    SELECT a.location_id, b.location_id AS peer_id, count(*) AS shared_items,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM assortments a
    JOIN assortments b ON a.item_id = b.item_id AND a.location_id <> b.location_id
    GROUP BY a.location_id, b.location_id, a.n, b.n
)
SELECT location_id, (row_number() OVER w)::INTEGER AS place, peer_id, shared_items, similarity
FROM pairs
WINDOW w AS (PARTITION BY location_id ORDER BY similarity DESC, peer_id)
QUALIFY place <= 3
