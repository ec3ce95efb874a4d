SELECT *, 100 * spender_count / sum(spender_count) OVER () AS spender_share_pct,
    sum(total_spent) OVER () AS list_revenue, (sum(order_count) OVER ())::BIGINT AS list_orders,
    list_revenue / sum(spender_count) OVER () AS avg_spend_per_top_customer
FROM (
    SELECT region, count(*) AS spender_count, sum(order_count)::BIGINT AS order_count, sum(total_spent) AS total_spent
    FROM top_stored_spenders
    GROUP BY region
)
