WITH months AS (
    SELECT period, revenue AS month_revenue, order_count AS month_orders,
        sum(revenue) OVER () AS total_revenue, (sum(order_count) OVER ())::BIGINT AS total_orders,
        avg(revenue) OVER () AS avg_monthly_revenue, avg(order_count) OVER () AS avg_monthly_orders
    FROM stored_months
)
(SELECT 'peak_revenue' AS extreme, * FROM months ORDER BY month_revenue DESC, period LIMIT 1)
UNION ALL (SELECT 'low_revenue', * FROM months ORDER BY month_revenue, period LIMIT 1)
UNION ALL (SELECT 'peak_orders', * FROM months ORDER BY month_orders DESC, period LIMIT 1)
UNION ALL (SELECT 'low_orders', * FROM months ORDER BY month_orders, period LIMIT 1)
