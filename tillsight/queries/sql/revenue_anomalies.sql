WITH days AS (
    SELECT region, order_date_time::DATE AS order_date, sum(total_amount) AS revenue FROM regional_orders GROUP BY ALL
), calendar AS (
    SELECT region, unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM days))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM days)
), filled AS (
    SELECT region, order_date, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN days USING (region, order_date)
), compared AS (
    SELECT *, list(revenue) OVER (PARTITION BY region ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM filled
)
SELECT region, order_date, revenue, list_avg(earlier) AS baseline_mean, list_stddev_samp(earlier) AS baseline_std,
    (revenue - baseline_mean) / nullif(baseline_std, 0) AS z_score, coalesce(abs(z_score) > 3, false) AS is_anomaly
FROM compared
WHERE len(earlier) = 28
