SELECT strftime(order_date_time, '%Y-%m') AS order_month,
    count(*) FILTER (NOT is_kept) AS deleted_orders,
    count(*) FILTER (is_kept) AS kept_orders,
    coalesce(sum(total_amount) FILTER (is_kept), 0) AS kept_revenue
FROM (SELECT *, order_date_time >= TIMESTAMP '2025-04-01 06:00:00' - INTERVAL 365 DAY AS is_kept FROM stored_orders)
GROUP BY order_month
