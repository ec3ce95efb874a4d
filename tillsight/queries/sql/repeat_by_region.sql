SELECT region, count(*) AS repeat_customers, sum(order_count)::BIGINT AS total_orders,
    sum(total_spent) AS total_revenue, avg(total_spent / order_count) AS avg_order_value,
    100 * count(*) / sum(count(*)) OVER () AS customer_share_pct
FROM stored_buyers
WHERE customer_id IS NOT NULL AND order_count > 1
GROUP BY region
