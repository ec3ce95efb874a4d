SELECT count(*) AS repeat_customers,
    coalesce(round_even(10000 * count(*) / (SELECT nullif(count(*), 0) FROM stored_customers), 0) / 100, 0)
        AS retention_rate,
    (SELECT count(*)::INTEGER FROM stored_months) AS months_analyzed,
    (SELECT CASE sign(avg(growth)) WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing' WHEN 0 THEN 'stable'
        ELSE 'unknown' END FROM monthly_growth WHERE measure = 'revenue') AS growth_trend,
    (SELECT count(*)::INTEGER FROM stored_regions) AS regions_covered,
    coalesce((SELECT region FROM stored_regions ORDER BY revenue DESC, region LIMIT 1), 'N/A') AS top_region,
    (SELECT coalesce(quantile_cont(total_spent, 0.8), 0) FROM recent_buyers) AS vip_threshold,
    (SELECT count(*) FROM segmented_buyers WHERE segment = 'VIP') AS vip_customers
FROM stored_buyers
WHERE order_count > 1
