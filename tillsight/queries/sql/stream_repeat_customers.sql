SELECT mobile_number, count(*) AS order_count, min(seen) AS first_seen, min(seen, 2)[2] AS repeat_since
FROM (SELECT mobile_number, order_id, min(drop_date) AS seen FROM valid_orders GROUP BY ALL)
GROUP BY mobile_number
HAVING count(*) > 1
