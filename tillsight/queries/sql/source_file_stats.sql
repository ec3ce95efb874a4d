SELECT source, file_id, strlen(file_text) AS size_bytes,
    round_even(strlen(file_text) * 100 / 1048576, 0) / 100 AS size_mb,
    file_text IS NOT NULL AS is_readable,
    if(contains(file_name, '.'), '.' || lower(split_part(file_name, '.', -1)), '') AS extension,
    delivered_at AS modified_time
FROM (SELECT 'customers' AS source, * FROM customer_files UNION ALL SELECT 'orders', * FROM order_files)
