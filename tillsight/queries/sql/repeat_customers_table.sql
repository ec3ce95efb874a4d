SELECT customer_id, customer_name, mobile_number, region, order_count, total_spent,
    row_number() OVER (ORDER BY order_count DESC, mobile_number) AS order_rank
FROM stored_buyers
WHERE customer_id IS NOT NULL AND order_count > 1
