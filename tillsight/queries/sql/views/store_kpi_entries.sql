SELECT 'repeat_customers' AS kpi, customer_id AS item, order_count, total_spent AS revenue
FROM stored_buyers WHERE customer_id IS NOT NULL AND order_count > 1
UNION ALL SELECT 'monthly_trends', period, order_count, revenue FROM stored_months
UNION ALL SELECT 'regional_revenue', region, count(*), sum(total_amount)
FROM regional_orders WHERE customer_id IS NOT NULL GROUP BY region
UNION ALL SELECT 'top_spenders', customer_id, order_count, total_spent FROM top_stored_spenders
