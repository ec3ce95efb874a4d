SELECT risk_level, count(*) AS customer_count, avg(days_since_last_order) AS avg_days_inactive
FROM rated_buyers
GROUP BY risk_level
