SELECT spend_rank, customer_id, customer_name, mobile_number, region,
    order_count AS recent_order_count, total_spent AS recent_total_spent, avg_order_value, last_order
FROM top_stored_spenders
