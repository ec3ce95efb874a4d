-- Every mobile with stored orders, and its customer if it has one.
SELECT mobile_number, customer_id, customer_name, region,
    count(*) AS order_count, sum(total_amount) AS total_spent, max(order_date_time) AS last_order
FROM stored_orders LEFT JOIN stored_customers USING (mobile_number)
GROUP BY ALL
