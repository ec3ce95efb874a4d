SELECT * FROM checked_orders WHERE len(errors) = 0
