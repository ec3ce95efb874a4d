SELECT (row_number() OVER (ORDER BY total_spent DESC, mobile_number))::INTEGER AS spend_rank,
    if(length(customer_name) > 10, customer_name[:10] || '...', coalesce(customer_name, 'Unknown')) AS display_name,
    total_spent,
    (SELECT count(*) FROM stored_buyers WHERE order_count > 1) AS repeat_customers,
    (SELECT coalesce(sum(total_spent), 0) FROM stored_buyers WHERE order_count > 1) AS repeat_revenue,
    (SELECT count(*)::INTEGER FROM stored_months) AS months_analyzed,
    (SELECT count(*)::INTEGER FROM stored_regions) AS regions_analyzed,
    (SELECT region FROM stored_regions ORDER BY revenue DESC, region LIMIT 1) AS top_region
FROM recent_buyers
QUALIFY spend_rank <= 5
