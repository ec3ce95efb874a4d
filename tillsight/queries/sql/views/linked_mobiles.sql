-- Every mobile in a valid record, with the sides it is on.
SELECT mobile_number, bool_or(side = 'customer') AS has_customer, bool_or(side = 'order') AS has_order
FROM (SELECT mobile_number, 'customer' AS side FROM valid_customers
    UNION ALL SELECT mobile_number, 'order' FROM valid_orders)
GROUP BY mobile_number
