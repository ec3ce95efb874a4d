SELECT record_id, source_file, c.customer_id, mobile_number,
    if(s.customer_id IS NULL, 'mobile_claimed_earlier', 'mobile_of_another_customer') AS refusal
FROM (SELECT DISTINCT ON (customer_id) * FROM valid_customers ORDER BY record_id DESC) c
LEFT JOIN stored_customers s USING (mobile_number)
QUALIFY c.customer_id <> coalesce(s.customer_id, arg_min(c.customer_id, record_id) OVER (PARTITION BY mobile_number))
