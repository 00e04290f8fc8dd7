WITH RECURSIVE strong AS (
    SELECT item_a, item_b
    FROM item_pairs p
    JOIN item_baskets a ON a.item_id = item_a
    JOIN item_baskets b ON b.item_id = item_b
    WHERE p.baskets >= 3 AND p.baskets * 50 >= a.baskets + b.baskets - p.baskets
),
links AS MATERIALIZED (SELECT * FROM strong UNION ALL SELECT item_b, item_a FROM strong),
lowest (item_id, group_id) USING KEY (item_id) AS (
    SELECT item_id, item_id FROM item_baskets
    UNION ALL
    SELECT item_b, min(changed.group_id)
    FROM lowest changed
    JOIN links ON item_a = changed.item_id
    JOIN recurring.lowest known ON known.item_id = item_b AND changed.group_id < known.group_id
    GROUP BY item_b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
