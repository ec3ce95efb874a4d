SELECT *,
    CASE
        WHEN total_spent >= quantile_cont(total_spent, 0.8) OVER () THEN 'VIP'
        WHEN total_spent >= quantile_cont(total_spent, 0.6) OVER () THEN 'High Value'
        WHEN total_spent >= quantile_cont(total_spent, 0.4) OVER () THEN 'Medium Value'
        WHEN total_spent >= quantile_cont(total_spent, 0.2) OVER () THEN 'Low Value'
        ELSE 'Minimal'
    END AS segment
FROM recent_buyers
