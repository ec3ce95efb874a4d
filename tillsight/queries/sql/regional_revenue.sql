SELECT *, total_revenue / unique_customers AS revenue_per_customer,
    100 * total_revenue / sum(total_revenue) OVER () AS revenue_share_pct,
    100 * total_orders / sum(total_orders) OVER () AS order_share_pct,
    100 * unique_customers / sum(unique_customers) OVER () AS customer_share_pct
FROM (
    SELECT coalesce(region, 'Unknown') AS region,
        count(*) AS total_orders, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
        coalesce(stddev_samp(total_amount), 0) AS revenue_std,
        min(total_amount) AS min_order_value, max(total_amount) AS max_order_value,
        count(DISTINCT mobile_number) AS unique_customers, sum(sku_count)::BIGINT AS total_items_sold
    FROM valid_orders LEFT JOIN latest_customers USING (mobile_number)
    GROUP BY ALL
)
