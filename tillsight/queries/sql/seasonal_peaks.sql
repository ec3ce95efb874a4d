SELECT region, monthname(order_date_time) AS peak_month, sum(total_amount) AS peak_revenue, count(*) AS peak_orders
FROM regional_orders
GROUP BY region, peak_month
QUALIFY row_number() OVER (PARTITION BY region ORDER BY peak_revenue DESC, peak_month) = 1
