SELECT record_id, order_id, mobile_number, order_date_time, total_amount,
    order_date_time >= TIMESTAMP '2025-10-01 06:00:00' - INTERVAL 30 DAY AS in_rolling,
    order_date_time::DATE BETWEEN DATE '2025-10-01' - 30 AND DATE '2025-10-01' AS in_calendar
FROM valid_orders
WHERE in_rolling OR in_calendar
