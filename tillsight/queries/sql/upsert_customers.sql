WITH candidates AS (
    SELECT DISTINCT ON (customer_id) * FROM valid_customers ORDER BY record_id DESC
), kept AS (
    SELECT DISTINCT ON (mobile_number) *, TIMESTAMP '2025-10-01 06:00:00' AS load_time
    FROM candidates c
    WHERE NOT EXISTS (
        FROM stored_customers s WHERE s.mobile_number = c.mobile_number AND s.customer_id <> c.customer_id)
    ORDER BY record_id
)
SELECT customer_id, k.customer_name, k.mobile_number, k.region, coalesce(s.created_at, load_time) AS created_at,
    load_time AS updated_at, if(s.created_at IS NULL, 'inserted', 'updated') AS action
FROM kept k LEFT JOIN stored_customers s USING (customer_id)
UNION ALL SELECT *, 'untouched' FROM stored_customers ANTI JOIN kept USING (customer_id)
