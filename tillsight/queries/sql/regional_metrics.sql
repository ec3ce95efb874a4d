SELECT count(*)::INTEGER AS total_regions,
    if(count(*) > 1 AND sum(revenue) > 0,
        2 * sum(place * revenue) / (count(*) * sum(revenue)) - (count(*) + 1) / count(*), 0) AS concentration_index,
    if(count(*) > 1 AND sum(revenue) > 0, -sum(if(part > 0, part * ln(part), 0)) / ln(count(*)), 0) AS diversity_index,
    max(revenue) AS max_revenue, min(revenue) AS min_revenue, avg(revenue) AS avg_revenue,
    stddev_samp(revenue) AS revenue_std, if(min(revenue) > 0, max(revenue) / min(revenue), NULL) AS gap_ratio,
    avg(mobiles) AS avg_customers, avg(order_count) AS avg_orders
FROM (
    SELECT *, row_number() OVER (ORDER BY revenue) AS place, revenue / nullif(sum(revenue) OVER (), 0) AS part
    FROM stored_regions
)
HAVING count(*) > 0
