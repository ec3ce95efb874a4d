SELECT a.region AS region_1, b.region AS region_2,
    a.revenue AS revenue_1, b.revenue AS revenue_2, a.revenue - b.revenue AS revenue_difference,
    if(b.revenue > 0, 100 * (a.revenue - b.revenue) / b.revenue, 0) AS revenue_difference_pct,
    a.order_count AS orders_1, b.order_count AS orders_2, a.order_count - b.order_count AS order_difference,
    a.mobiles AS customers_1, b.mobiles AS customers_2, a.mobiles - b.mobiles AS customer_difference
FROM stored_regions a JOIN stored_regions b ON a.region = 'North' AND b.region = 'South'
