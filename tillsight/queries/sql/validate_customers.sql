SELECT record_id, len(errors) = 0 AS is_valid, errors,
    if(len(errors) = 0, COLUMNS(['customer_id', 'customer_name', 'mobile_number', 'region']), NULL) AS '\0'
FROM checked_customers
