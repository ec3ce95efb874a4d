SELECT metric,
    (row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, revenue DESC, region))::INTEGER AS region_rank,
    region, metric_value
FROM (
    SELECT region, revenue, unnest(['revenue', 'orders', 'customers', 'avg_order_value']) AS metric,
        unnest([revenue, order_count, mobiles, revenue / order_count]) AS metric_value
    FROM stored_regions
)
QUALIFY region_rank <= 3
