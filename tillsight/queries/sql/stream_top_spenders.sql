SELECT list_date AS drop_date,
    (row_number() OVER (PARTITION BY list_date ORDER BY sum(total_amount) DESC, mobile_number))::INTEGER AS spend_rank,
    mobile_number, sum(total_amount) AS total_spent, count(*) AS order_count
FROM (SELECT DISTINCT drop_date AS list_date FROM valid_orders)
JOIN valid_orders o ON o.drop_date <= list_date AND order_date_time >= list_date + INTERVAL 6 HOUR - INTERVAL 30 DAY
GROUP BY list_date, mobile_number
QUALIFY spend_rank <= 10
