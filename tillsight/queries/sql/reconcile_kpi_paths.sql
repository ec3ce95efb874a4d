WITH marked AS (
    SELECT *, mobile_number NOT IN (SELECT mobile_number FROM valid_customers) AS is_orphan FROM valid_orders
), fates AS (
    SELECT *, NOT is_orphan AND record_id = max(record_id) OVER (PARTITION BY order_id, is_orphan) AS is_loaded
    FROM marked
)
SELECT strftime(order_date_time, '%Y-%m') AS period,
    count(*) AS direct_orders, sum(total_amount) AS direct_revenue,
    count(*) FILTER (is_loaded) AS table_orders, coalesce(sum(total_amount) FILTER (is_loaded), 0) AS table_revenue,
    count(*) FILTER (is_orphan) AS orphan_records,
    count(*) FILTER (NOT is_orphan AND NOT is_loaded) AS superseded_records,
    bool_and(is_loaded) AS agrees
FROM fates
GROUP BY period
