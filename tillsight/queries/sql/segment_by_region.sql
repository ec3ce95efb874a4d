SELECT coalesce(region, 'Unknown') AS region, segment, count(*) AS customer_count
FROM segmented_buyers
GROUP BY ALL
