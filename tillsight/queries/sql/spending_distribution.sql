SELECT count(*) AS customer_count, min(total_spent) AS min_spending, max(total_spent) AS max_spending,
    stddev_samp(total_spent) AS std_spending,
    quantile_cont(total_spent, 0.2) AS p20, quantile_cont(total_spent, 0.4) AS p40,
    quantile_cont(total_spent, 0.5) AS p50, quantile_cont(total_spent, 0.6) AS p60,
    quantile_cont(total_spent, 0.75) AS p75, quantile_cont(total_spent, 0.8) AS p80,
    quantile_cont(total_spent, 0.9) AS p90, quantile_cont(total_spent, 0.95) AS p95
FROM recent_buyers
HAVING count(*) > 0
