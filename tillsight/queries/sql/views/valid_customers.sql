SELECT * FROM checked_customers WHERE len(errors) = 0
