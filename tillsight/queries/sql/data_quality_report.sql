WITH findings AS (
    SELECT (SELECT count(*) FROM valid_customers) AS customer_records,
        count(*) AS order_records,
        (SELECT count(*) - count(DISTINCT mobile_number) FROM valid_customers) AS duplicate_mobiles,
        count(*) - count(DISTINCT order_id) AS duplicate_order_ids,
        median(total_amount) AS median_amount,
        (SELECT count(*) FROM linked_mobiles WHERE NOT has_customer) AS orphan_mobiles,
        (SELECT coalesce(avg(if(has_customer AND has_order, 100, 0)), 0) FROM linked_mobiles) AS integrity_score
    FROM valid_orders
)
SELECT *,
    100 - if(duplicate_mobiles > 0, 10, 0) - if(duplicate_order_ids > 0, 10, 0)
        - if(integrity_score < 95, 15, 0) AS score,
    CASE WHEN score >= 95 THEN 'Excellent' WHEN score >= 85 THEN 'Good' WHEN score >= 70 THEN 'Fair' ELSE 'Poor' END
        AS grade,
    if(duplicate_mobiles > 0, ['consolidate_mobiles'], []) || if(duplicate_order_ids > 0, ['resolve_order_ids'], [])
        || if(orphan_mobiles > 0, ['add_customers'], []) || if(integrity_score < 95, ['improve_linking'], [])
        AS recommendations
FROM findings
