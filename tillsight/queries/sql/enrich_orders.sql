SELECT order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount, customer_id, customer_name, region,
    strftime(order_date_time, '%Y-%m') AS order_month, year(order_date_time)::INTEGER AS order_year,
    floor(date_diff('microsecond', order_date_time, TIMESTAMP '2025-04-01 06:00:00') / 86400e6)::BIGINT
        AS days_since_order,
    CASE regexp_extract(sku_id, 'SKU-([0-9])', 1)
        WHEN '1' THEN 'Electronics' WHEN '2' THEN 'Clothing' WHEN '3' THEN 'Books' WHEN '4' THEN 'Home'
    END AS sku_category
FROM stored_orders LEFT JOIN stored_customers USING (mobile_number)
