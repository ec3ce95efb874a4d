SELECT strftime(order_date_time, '%Y-%m') AS order_month, region,
    CASE regexp_extract(sku_id, 'SKU-([0-9])', 1)
        WHEN '1' THEN 'Electronics' WHEN '2' THEN 'Clothing' WHEN '3' THEN 'Books' WHEN '4' THEN 'Home' ELSE 'Other'
    END AS sku_category,
    count(*) AS order_count, sum(sku_count)::BIGINT AS total_items, sum(total_amount) AS total_revenue,
    count(DISTINCT mobile_number) AS unique_customers
FROM regional_orders
GROUP BY ALL
