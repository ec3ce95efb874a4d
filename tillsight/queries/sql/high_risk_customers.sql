SELECT customer_name, mobile_number, days_since_last_order, region FROM rated_buyers WHERE risk_level = 'High Risk'
