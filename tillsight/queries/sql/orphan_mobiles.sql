SELECT mobile_number, count(*) AS order_count, sum(total_amount) AS total_amount
FROM valid_orders ANTI JOIN valid_customers USING (mobile_number)
GROUP BY mobile_number
