SELECT source, rule, count(*) AS error_count
FROM (SELECT 'customers' AS source, unnest(errors) AS rule FROM checked_customers
    UNION ALL SELECT 'orders', unnest(errors) FROM checked_orders)
GROUP BY source, rule
