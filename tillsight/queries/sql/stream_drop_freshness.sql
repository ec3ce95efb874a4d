SELECT drop_date, count(*) AS total_records, count(*) - count(delay) AS rejected_records,
    count(*) FILTER (delay = 1) AS on_time_records, count(*) FILTER (delay > 1) AS late_records,
    count(*) FILTER (delay < 1) AS early_records, max(delay)::INTEGER AS max_delay_days
FROM (SELECT drop_date, if(len(errors) = 0, drop_date - order_date_time::DATE, NULL) AS delay FROM checked_orders)
GROUP BY drop_date
