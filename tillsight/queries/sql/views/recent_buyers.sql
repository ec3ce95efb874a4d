-- Every mobile with stored orders in the last 30 days, and its customer if it has one.
SELECT mobile_number, customer_id, customer_name, region,
    count(*) AS order_count, sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value,
    coalesce(stddev_samp(total_amount), 0) AS spending_std, sum(sku_count)::BIGINT AS total_items,
    min(order_date_time) AS first_order, max(order_date_time) AS last_order
FROM stored_orders LEFT JOIN stored_customers USING (mobile_number)
WHERE order_date_time >= TIMESTAMP '2025-04-01 06:00:00' - INTERVAL 30 DAY
GROUP BY ALL
