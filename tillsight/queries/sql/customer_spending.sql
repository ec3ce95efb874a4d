SELECT mobile_number, coalesce(customer_id, 'Unknown') AS customer_id,
    coalesce(customer_name, 'Unknown') AS customer_name, coalesce(region, 'Unknown') AS region,
    order_count AS total_orders, total_spent, avg_order_value, spending_std, total_items, first_order, last_order,
    date_sub('day', first_order, last_order) + 1 AS days_active,
    order_count / days_active AS orders_per_day, total_spent / days_active AS spending_per_day
FROM recent_buyers
