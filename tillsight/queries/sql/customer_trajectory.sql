SELECT order_id, mobile_number, order_date_time, total_amount AS order_amount,
    sum(total_amount) OVER history AS cumulative_spending,
    date_sub('day', min(order_date_time) OVER history, order_date_time) AS days_since_first_order
FROM stored_orders
WINDOW history AS (PARTITION BY mobile_number ORDER BY order_date_time, order_id)
