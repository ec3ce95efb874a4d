SELECT count(*) AS total_records,
    (SELECT coalesce(sum(len(errors)), 0)::BIGINT FROM checked_customers) AS validation_errors,
    count(*) - count(DISTINCT customer_id) AS duplicate_customer_ids,
    count(*) - count(DISTINCT mobile_number) AS duplicate_mobile_numbers,
    coalesce(min(length(mobile_number)), 0)::INTEGER AS min_mobile_length,
    coalesce(max(length(mobile_number)), 0)::INTEGER AS max_mobile_length,
    coalesce(avg(length(mobile_number)), 0) AS avg_mobile_length,
    (SELECT coalesce(list({region: region, records: records} ORDER BY region), [])
        FROM (SELECT region, count(*) AS records FROM valid_customers GROUP BY region)) AS region_distribution
FROM valid_customers
