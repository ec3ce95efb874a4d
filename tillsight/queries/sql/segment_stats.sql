SELECT *, 100 * customer_count / sum(customer_count) OVER () AS customer_share_pct,
    if(sum(total_revenue) OVER () > 0, 100 * total_revenue / sum(total_revenue) OVER (), 0) AS revenue_share_pct
FROM (
    SELECT segment, count(*) AS customer_count, sum(total_spent) AS total_revenue,
        avg(total_spent) AS avg_revenue_per_customer, avg(order_count) AS avg_orders_per_customer,
        avg(avg_order_value) AS avg_order_value
    FROM segmented_buyers
    GROUP BY segment
)
