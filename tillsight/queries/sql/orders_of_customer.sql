SELECT order_id, order_date_time, sku_id, sku_count, total_amount,
    coalesce(customer_name, 'Unknown') AS customer_name, coalesce(region, 'Unknown') AS region
FROM stored_orders LEFT JOIN stored_customers USING (mobile_number)
WHERE mobile_number = '9000000000'
