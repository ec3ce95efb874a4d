SELECT (row_number() OVER (ORDER BY total_spent DESC, mobile_number))::INTEGER AS spend_rank, *
FROM recent_buyers
WHERE customer_id IS NOT NULL
QUALIFY spend_rank <= 10
