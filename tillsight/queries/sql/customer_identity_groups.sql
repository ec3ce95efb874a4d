WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, mobile_number FROM valid_customers
), reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN uses a ON a.customer_id = r.other_id JOIN uses b ON b.mobile_number = a.mobile_number
)
SELECT r.customer_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size,
    count(DISTINCT mobile_number) AS group_mobiles
FROM reachable r JOIN uses u ON u.customer_id = r.other_id
GROUP BY r.customer_id
