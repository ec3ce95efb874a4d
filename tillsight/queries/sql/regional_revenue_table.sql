SELECT *,
    if(sum(total_revenue) OVER () > 0, 100 * total_revenue / sum(total_revenue) OVER (), 0) AS revenue_percentage,
    region = first(region) OVER (ORDER BY total_revenue DESC, region) AS is_top,
    region = first(region) OVER (ORDER BY total_revenue, region) AS is_bottom,
    avg(total_revenue) OVER () AS avg_revenue_per_region
FROM (
    SELECT region, count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
        sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
    FROM stored_orders JOIN stored_customers USING (mobile_number)
    GROUP BY region
)
