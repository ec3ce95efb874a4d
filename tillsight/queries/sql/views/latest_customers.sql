-- Each mobile's last valid customer record.
SELECT DISTINCT ON (mobile_number) mobile_number, customer_id, customer_name, region
FROM valid_customers
ORDER BY record_id DESC
