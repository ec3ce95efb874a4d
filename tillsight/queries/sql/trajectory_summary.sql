SELECT mobile_number, coalesce(customer_name, 'Unknown') AS customer_name, coalesce(region, 'Unknown') AS region,
    count(*) AS total_orders, sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value,
    date_sub('day', min(order_date_time), max(order_date_time)) AS lifetime_days,
    if(last(total_amount ORDER BY order_date_time, order_id) > first(total_amount ORDER BY order_date_time, order_id),
        'increasing', 'stable') AS spending_trend
FROM stored_orders LEFT JOIN stored_customers USING (mobile_number)
GROUP BY ALL
