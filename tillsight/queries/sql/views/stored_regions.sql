SELECT region, sum(total_amount) AS revenue, count(*) AS order_count, count(DISTINCT mobile_number) AS mobiles
FROM regional_orders
GROUP BY region
