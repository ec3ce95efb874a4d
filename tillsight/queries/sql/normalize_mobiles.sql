SELECT record_id, mobile_number FROM checked_orders
