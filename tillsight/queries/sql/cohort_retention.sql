WITH dated AS (
    SELECT *, min(order_date_time) OVER (PARTITION BY mobile_number) AS first_order FROM stored_orders
), cells AS (
    SELECT strftime(first_order, '%Y-%m') AS cohort_month,
        date_diff('month', first_order, order_date_time)::INTEGER AS months_since,
        count(DISTINCT mobile_number) AS active_customers, sum(total_amount) AS revenue
    FROM dated
    GROUP BY ALL
)
SELECT cohort_month, months_since, active_customers,
    max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
    100 * active_customers / cohort_size AS retention_pct, revenue
FROM cells
