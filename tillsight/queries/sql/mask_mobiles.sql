SELECT record_id,
    if(length(mobile) < 4, repeat('*', length(mobile)),
        left(mobile, 2) || repeat('*', length(mobile) - 4) || right(mobile, 2)) AS masked_mobile
FROM (SELECT record_id, coalesce(mobile_number, '') AS mobile FROM customer_feed)
