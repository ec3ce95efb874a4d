SELECT strftime(order_date_time, '%Y-%m') AS period, sum(total_amount) AS revenue, count(*) AS order_count
FROM stored_orders
GROUP BY period
