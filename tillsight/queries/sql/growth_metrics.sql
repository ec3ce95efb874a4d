SELECT measure, avg(growth) AS avg_growth_pct, coalesce(stddev_samp(growth), 0) AS volatility,
    round_even(arg_max(growth, period), 2) AS latest_growth_pct,
    if(arg_min(figure, period) > 0, 100 * (arg_max(figure, period) / arg_min(figure, period) - 1), 0)
        AS overall_growth_pct,
    CASE sign(avg(growth)) WHEN 1 THEN 'increasing' WHEN -1 THEN 'decreasing' ELSE 'stable' END AS direction,
    min(period) AS start_period, max(period) AS end_period, count(*)::INTEGER AS months_analyzed
FROM monthly_growth
GROUP BY measure
HAVING count(*) > 1
