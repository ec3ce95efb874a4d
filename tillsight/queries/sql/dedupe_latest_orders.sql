SELECT DISTINCT ON (order_id) order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, record_id,
    count(*) OVER (PARTITION BY order_id) AS record_count
FROM valid_orders
ORDER BY record_id DESC
