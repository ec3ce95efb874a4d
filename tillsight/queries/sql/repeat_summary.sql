WITH totals AS (
    SELECT (SELECT count(*) FROM stored_customers) AS total_customers,
        (SELECT count(*) FROM stored_orders) AS all_orders,
        (SELECT sum(total_amount) FROM stored_orders) AS all_revenue,
        count(*) AS repeat_customers,
        coalesce(sum(order_count), 0)::BIGINT AS repeat_orders, coalesce(sum(total_spent), 0) AS repeat_revenue
    FROM stored_buyers
    WHERE customer_id IS NOT NULL AND order_count > 1
)
SELECT total_customers, repeat_customers, total_customers - repeat_customers AS single_order_customers,
    coalesce(round_even(10000 * repeat_customers / nullif(total_customers, 0), 0) / 100, 0) AS repeat_rate,
    repeat_orders, repeat_revenue,
    coalesce(repeat_orders / nullif(repeat_customers, 0), 0) AS avg_orders_per_repeat,
    coalesce(repeat_revenue / nullif(repeat_customers, 0), 0) AS avg_revenue_per_repeat,
    coalesce(all_orders / nullif(total_customers, 0), 0) AS avg_orders_per_customer,
    coalesce(all_revenue / nullif(total_customers, 0), 0) AS avg_revenue_per_customer
FROM totals
