SELECT kpi, item, order_count, revenue FROM store_kpi_entries
