SELECT key_kind, key_value, count(*) AS occurrences, count(*) - 1 AS extra_records, min(record_id) AS first_record_id
FROM (SELECT 'customer_id' AS key_kind, customer_id AS key_value, record_id FROM valid_customers
    UNION ALL SELECT 'customer_mobile', mobile_number, record_id FROM valid_customers
    UNION ALL SELECT 'order_id', order_id, record_id FROM valid_orders)
GROUP BY key_kind, key_value
HAVING count(*) > 1
