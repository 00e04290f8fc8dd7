WITH splits AS (
    SELECT [i FOR i IN item_ids IF i <> consequent] AS antecedent, consequent, baskets
    FROM (SELECT *, unnest(item_ids) AS consequent FROM frequent_sets)
)
SELECT s.*, s.baskets / a.baskets AS confidence,
       confidence / (c.baskets / (SELECT count(DISTINCT order_number) FROM basket_items)) AS lift
FROM splits s
JOIN frequent_sets a ON a.item_ids = antecedent
JOIN item_baskets c ON c.item_id = consequent
WHERE s.baskets * 2 >= a.baskets
