SELECT record_id, source_file, order_id, mobile_number, total_amount, 'unknown_customer' AS refusal
FROM valid_orders ANTI JOIN stored_customers USING (mobile_number)
