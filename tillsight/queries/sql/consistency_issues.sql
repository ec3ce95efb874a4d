SELECT issue, sum(cases)::BIGINT AS issue_count, min(offender, 5) AS examples
FROM (
    SELECT if(has_order, 'orphan_mobiles', 'customers_without_orders') AS issue, mobile_number AS offender, 1 AS cases
    FROM linked_mobiles WHERE has_order <> has_customer
    UNION ALL SELECT 'duplicate_' || key_kind || 's', key_value, extra_records FROM repeated_keys
)
GROUP BY issue
