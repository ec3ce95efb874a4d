-- Each month's revenue and orders, with their growth from the month before; null in the first.
SELECT measure, period, figure,
    lag(figure) OVER (PARTITION BY measure ORDER BY period) AS previous,
    CASE WHEN previous > 0 THEN 100 * (figure - previous) / previous WHEN previous <= 0 THEN 0 END AS growth
FROM (SELECT 'revenue' AS measure, period, revenue AS figure FROM stored_months
    UNION ALL SELECT 'orders', period, order_count FROM stored_months)
