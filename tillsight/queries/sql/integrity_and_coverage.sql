SELECT *, if(customer_records > 0, 100 * order_mobiles / customer_records, 0) AS coverage_pct
FROM (
    SELECT count(*) FILTER (has_customer) AS customer_mobiles, count(*) FILTER (has_order) AS order_mobiles,
        count(*) FILTER (has_customer AND has_order) AS shared_mobiles,
        count(*) FILTER (NOT has_customer) AS orphan_mobiles, count(*) FILTER (NOT has_order) AS idle_mobiles,
        if(count(*) > 0, 100 * shared_mobiles / count(*), 0) AS integrity_score,
        (SELECT count(*) FROM valid_customers) AS customer_records
    FROM linked_mobiles
)
