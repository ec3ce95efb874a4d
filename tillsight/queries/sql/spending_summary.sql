WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_spent DESC, mobile_number) AS place,
        place <= greatest(count(*) OVER () // 10, 1) AS is_in_decile
    FROM recent_buyers
)
SELECT TIMESTAMP '2025-04-01 06:00:00' - INTERVAL 30 DAY AS cutoff,
    count(*) AS total_customers, sum(order_count)::BIGINT AS total_orders, sum(total_spent) AS total_revenue,
    avg(order_count) AS avg_orders_per_customer, avg(total_spent) AS avg_revenue_per_customer,
    min(first_order) AS first_order, max(last_order) AS last_order,
    arg_min(mobile_number, place) AS top_mobile, arg_min(coalesce(customer_name, 'Unknown'), place) AS top_name,
    max(total_spent) AS top_spent, count(*) FILTER (is_in_decile) AS top_decile_customers,
    if(total_revenue > 0, 100 * sum(total_spent) FILTER (is_in_decile) / total_revenue, 0) AS top_decile_share_pct
FROM ranked
HAVING count(*) > 0
