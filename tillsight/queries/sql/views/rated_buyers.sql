SELECT mobile_number, customer_id, customer_name, region, last_order,
    floor(date_diff('microsecond', last_order, TIMESTAMP '2025-04-01 06:00:00') / 86400e6)::BIGINT
        AS days_since_last_order,
    CASE WHEN days_since_last_order >= 45 THEN 'High Risk' WHEN days_since_last_order >= 30 THEN 'Medium Risk'
        ELSE 'Low Risk' END AS risk_level
FROM stored_buyers
