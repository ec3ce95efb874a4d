SELECT (row_number() OVER (ORDER BY total_spent DESC, order_count DESC, mobile_number))::INTEGER AS spend_rank,
    mobile_number, customer_name, region, order_count, total_spent
FROM stored_buyers
WHERE order_count > 1
QUALIFY spend_rank <= 10
