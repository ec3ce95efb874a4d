SELECT *,
    coalesce(100 * (total_revenue / lag(total_revenue) OVER (ORDER BY period) - 1), 0) AS revenue_growth_pct,
    coalesce(100 * (total_orders / lag(total_orders) OVER (ORDER BY period) - 1), 0) AS order_growth_pct
FROM (
    SELECT strftime(order_date_time, '%Y-%m') AS period,
        year(order_date_time)::INTEGER AS order_year, month(order_date_time)::INTEGER AS month_number,
        count(*) AS total_orders, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
        coalesce(stddev_samp(total_amount), 0) AS revenue_std, count(DISTINCT mobile_number) AS unique_customers
    FROM valid_orders
    GROUP BY ALL
)
