SELECT strftime(order_date_time, '%Y-%m') AS period, count(*) AS order_count, sum(total_amount) AS total_revenue,
    count(DISTINCT mobile_number) AS unique_customers
FROM (SELECT DISTINCT ON (order_id) * FROM valid_orders ORDER BY record_id DESC)
GROUP BY period
