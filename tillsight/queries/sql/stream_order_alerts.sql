SELECT order_id, mobile_number, order_date_time,
    count(*) OVER day_before AS window_orders, sum(total_amount) OVER day_before AS window_amount
FROM (SELECT * FROM valid_orders QUALIFY record_id = max(record_id) OVER (PARTITION BY order_id))
WINDOW day_before AS (PARTITION BY mobile_number ORDER BY order_date_time RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY window_orders >= 3
