SELECT mobile_number, customer_id, customer_name, region
FROM latest_customers ANTI JOIN valid_orders USING (mobile_number)
