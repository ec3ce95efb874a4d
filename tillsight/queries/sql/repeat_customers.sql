SELECT mobile_number, customer_id, customer_name, region,
    count(*) AS order_count, sum(total_amount) AS total_spent, avg(total_amount) AS avg_order_value,
    row_number() OVER (ORDER BY total_spent DESC, order_count DESC, mobile_number) AS spend_rank
FROM valid_orders LEFT JOIN latest_customers USING (mobile_number)
GROUP BY mobile_number, customer_id, customer_name, region
HAVING count(*) > 1
