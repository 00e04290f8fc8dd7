SELECT p.*, p.baskets / a.baskets AS confidence_a, p.baskets / b.baskets AS confidence_b,
       p.baskets * (SELECT count(DISTINCT order_number) FROM basket_items)
           / (a.baskets * b.baskets) AS lift
FROM item_pairs p
JOIN item_baskets a ON a.item_id = item_a
JOIN item_baskets b ON b.item_id = item_b
WHERE p.baskets >= 3
