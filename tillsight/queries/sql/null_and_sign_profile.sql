SELECT (SELECT count(*) FROM customer_feed) AS customer_records,
    (SELECT count(*) FROM customer_feed WHERE regexp_full_match(coalesce(customer_name, ''), '[\s\pZ\x0B\x85]*'))
        AS missing_names,
    (SELECT count(*) FROM customer_feed WHERE regexp_full_match(coalesce(region, ''), '[\s\pZ\x0B\x85]*'))
        AS missing_regions,
    count(*) AS order_records, count(*) - count(order_date_time) AS missing_dates,
    min(order_date_time) AS earliest, max(order_date_time) AS latest,
    count(*) - count(written_amount) AS missing_amounts,
    count(*) FILTER (written_amount = 0) AS zero_amounts, count(*) FILTER (written_amount < 0) AS negative_amounts,
    min(written_amount) AS min_amount, max(written_amount) AS max_amount,
    avg(written_amount) AS mean_amount, median(written_amount) AS median_amount
FROM checked_orders
