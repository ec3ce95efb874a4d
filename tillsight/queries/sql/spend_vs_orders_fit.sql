SELECT count(*) AS customer_count,
    if(count(DISTINCT order_count) > 1, regr_slope(total_spent, order_count), NULL) AS slope,
    if(count(DISTINCT order_count) > 1, regr_intercept(total_spent, order_count), NULL) AS intercept
FROM stored_buyers
WHERE order_count > 1
