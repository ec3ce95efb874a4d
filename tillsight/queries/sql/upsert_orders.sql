WITH winners AS (
    SELECT DISTINCT ON (order_id) *, TIMESTAMP '2025-10-01 06:00:00' AS load_time
    FROM valid_orders SEMI JOIN stored_customers USING (mobile_number)
    ORDER BY record_id DESC
)
SELECT order_id, w.mobile_number, w.order_date_time, w.sku_id, w.sku_count, w.total_amount,
    coalesce(s.created_at, load_time) AS created_at, load_time AS updated_at,
    if(s.created_at IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN stored_orders s USING (order_id)
UNION ALL SELECT *, 'untouched' FROM stored_orders ANTI JOIN winners USING (order_id)
