SELECT order_date_time::DATE AS order_date, coalesce(region, 'Unknown') AS region,
    count(*) AS total_orders, sum(total_amount) AS total_revenue, sum(sku_count)::BIGINT AS total_items
FROM valid_orders LEFT JOIN latest_customers USING (mobile_number)
GROUP BY ALL
