SELECT year(order_date_time)::INTEGER AS order_year, month(order_date_time)::INTEGER AS month_number,
    strftime(order_date_time, '%B %Y') AS month_name,
    count(*) AS order_count, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT mobile_number) AS unique_customers
FROM stored_orders
GROUP BY ALL
