SELECT mobile_number, customer_id, customer_name, region, last_order, days_since_last_order, risk_level
FROM rated_buyers
