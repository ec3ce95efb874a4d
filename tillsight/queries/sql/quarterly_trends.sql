SELECT strftime(order_date_time, '%Y') || 'Q' || quarter(order_date_time) AS order_quarter,
    count(*) AS total_orders, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT mobile_number) AS unique_customers
FROM stored_orders
GROUP BY order_quarter
