SELECT count(*) AS total_orders,
    (SELECT coalesce(sum(len(errors)), 0)::BIGINT FROM checked_orders) AS validation_errors,
    min(order_date_time) AS min_date, max(order_date_time) AS max_date,
    coalesce(date_sub('day', min_date, max_date), 0) AS days_span,
    coalesce(min(total_amount), 0) AS min_amount, coalesce(max(total_amount), 0) AS max_amount,
    coalesce(avg(total_amount), 0) AS avg_amount, coalesce(sum(total_amount), 0) AS total_revenue,
    coalesce(min(sku_count), 0) AS min_quantity, coalesce(max(sku_count), 0) AS max_quantity,
    coalesce(avg(sku_count), 0) AS avg_quantity, coalesce(sum(sku_count), 0)::BIGINT AS total_items,
    count(DISTINCT sku_id) AS unique_skus, count(DISTINCT mobile_number) AS unique_customers,
    if(unique_customers > 0, total_orders / unique_customers, 0) AS avg_orders_per_customer,
    count(*) - count(DISTINCT order_id) AS duplicate_order_ids
FROM valid_orders
