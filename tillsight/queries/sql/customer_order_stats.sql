SELECT mobile_number, count(*) AS order_count, sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value,
    coalesce(stddev_samp(total_amount), 0) AS spending_std,
    min(total_amount) AS min_order_value, max(total_amount) AS max_order_value, sum(sku_count)::BIGINT AS total_items,
    min(order_date_time) AS first_order, max(order_date_time) AS last_order
FROM stored_orders
GROUP BY mobile_number
