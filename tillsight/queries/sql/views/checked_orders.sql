-- All order records: cleaned fields (null if not good), the numbers as written, and error codes.
WITH trimmed AS (
    SELECT record_id, drop_date, source_file, order_id AS delivered_order_id,
        regexp_replace(
            coalesce(
                COLUMNS(['order_id', 'mobile_number', 'order_date_time', 'sku_id', 'sku_count', 'total_amount']), ''),
            '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS 'raw_\0'
    FROM order_feed
), cleaned AS (
    SELECT *,
        regexp_replace(raw_mobile_number, '[^0-9]', '', 'g') AS digits,
        try_cast(regexp_extract(regexp_replace(raw_sku_count, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$')
            AS DOUBLE) AS written_count,
        try_cast(regexp_extract(regexp_replace(raw_total_amount, '[^0-9.-]', '', 'g'), '^-?(\d+\.?\d*|\.\d+)$')
            AS DOUBLE) AS written_amount,
        if(starts_with(raw_order_id, 'ORD-'), raw_order_id, NULL) AS order_id,
        CASE
            WHEN regexp_full_match(digits, '[6-9][0-9]{9}') THEN digits
            WHEN regexp_full_match(digits, '91[0-9]{10,11}') THEN digits[3:]
        END AS mobile_number,
        CASE
            WHEN regexp_full_match(raw_order_date_time, '\d{4}-\d\d?-\d\d?([T ]\d\d?:\d\d?:\d\d?(\.\d{1,6})?)?')
            THEN try_strptime(
                raw_order_date_time, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
            WHEN regexp_full_match(raw_order_date_time, '\d\d?[-/]\d\d?[-/]\d{4} \d\d?:\d\d?:\d\d?')
            THEN try_strptime(raw_order_date_time, ['%d-%m-%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S'])
        END AS order_date_time,
        if(starts_with(raw_sku_id, 'SKU-'), raw_sku_id, NULL) AS sku_id,
        if(trunc(written_count) BETWEEN 1 AND 2147483647, trunc(written_count), NULL)::INTEGER AS sku_count,
        if(written_amount > 0, written_amount, NULL) AS total_amount
    FROM trimmed
)
SELECT record_id, drop_date, source_file, order_id, mobile_number, order_date_time, sku_id, sku_count, total_amount,
    delivered_order_id, raw_order_date_time AS order_date_time_str, written_count, written_amount,
    total_amount / sku_count AS unit_price,
    [if(field.raw = '', 'missing_', 'invalid_') || field.name FOR field IN [
        {name: 'order_id', raw: raw_order_id, bad: order_id IS NULL},
        {name: 'mobile_number', raw: raw_mobile_number, bad: mobile_number IS NULL},
        {name: 'order_date_time', raw: raw_order_date_time, bad: order_date_time IS NULL},
        {name: 'sku_id', raw: raw_sku_id, bad: sku_id IS NULL},
        {name: 'sku_count', raw: raw_sku_count, bad: sku_count IS NULL},
        {name: 'total_amount', raw: raw_total_amount, bad: total_amount IS NULL}
    ] IF field.bad] || if(total_amount / sku_count NOT BETWEEN 10 AND 100000, ['suspicious_unit_price'], []) AS errors
FROM cleaned
