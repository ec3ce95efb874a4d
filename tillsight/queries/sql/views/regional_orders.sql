-- Stored orders with their customer's id and region.
SELECT o.*, c.customer_id, coalesce(c.region, 'Unknown') AS region
FROM stored_orders o LEFT JOIN stored_customers c USING (mobile_number)
