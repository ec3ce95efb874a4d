SELECT record_id, coalesce(written_count, 1) AS sku_count, coalesce(written_amount, 0) AS total_amount,
    written_count IS NULL AS count_defaulted, written_amount IS NULL AS amount_defaulted
FROM checked_orders
