SELECT record_id, delivered_order_id AS order_id, sku_count, total_amount, unit_price,
    if(unit_price < 10, 'low', 'high') AS side
FROM checked_orders
WHERE unit_price < 10 OR unit_price > 100000
