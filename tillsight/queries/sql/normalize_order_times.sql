SELECT record_id, order_date_time,
    year(order_date_time)::INTEGER AS order_year, month(order_date_time)::INTEGER AS month_number,
    monthname(order_date_time) AS month_name, strftime(order_date_time, '%Y-%m') AS order_month,
    strftime(order_date_time, '%Y') || 'Q' || quarter(order_date_time) AS order_quarter
FROM checked_orders
