WITH lines AS (
    SELECT order_id, sku_id, count(*) OVER (PARTITION BY sku_id) AS baskets
    FROM (SELECT DISTINCT order_id, sku_id FROM valid_orders)
)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_id) FROM lines) / (a.baskets * b.baskets) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY a.sku_id, b.sku_id, a.baskets, b.baskets
HAVING count(*) >= 2
