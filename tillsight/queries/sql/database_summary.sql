SELECT (SELECT count(*) FROM stored_customers) AS total_customers,
    (SELECT count(DISTINCT region) FROM stored_customers) AS unique_regions,
    (SELECT coalesce(list({region: region, customers: customers} ORDER BY region), [])
        FROM (SELECT region, count(*) AS customers FROM stored_customers GROUP BY region)) AS customers_by_region,
    count(*) AS total_orders, coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(avg(total_amount), 0) AS avg_order_value, count(DISTINCT mobile_number) AS ordering_mobiles,
    min(order_date_time) AS earliest_order, max(order_date_time) AS latest_order
FROM stored_orders
