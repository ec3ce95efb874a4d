SELECT (row_number() OVER (ORDER BY total_spent DESC, mobile_number))::INTEGER AS spend_rank, *,
    date_sub('day', first_order, last_order) + 1 AS days_active,
    total_orders / days_active AS orders_per_day, total_spent / days_active AS spending_per_day
FROM (
    SELECT mobile_number, coalesce(customer_id, 'Unknown') AS customer_id,
        coalesce(customer_name, 'Unknown') AS customer_name, coalesce(region, 'Unknown') AS region,
        sum(total_amount) AS total_spent, count(*) AS total_orders, count(DISTINCT order_id) AS unique_orders,
        sum(sku_count)::BIGINT AS total_items, avg(total_amount) AS avg_order_value,
        coalesce(stddev_samp(total_amount), 0) AS spending_std,
        min(order_date_time) AS first_order, max(order_date_time) AS last_order
    FROM valid_orders LEFT JOIN latest_customers USING (mobile_number)
    WHERE order_date_time >= TIMESTAMP '2025-10-01 06:00:00' - INTERVAL 30 DAY
    GROUP BY ALL
)
QUALIFY spend_rank <= 10
