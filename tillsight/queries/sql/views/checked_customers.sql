-- Customer records other than padding: cleaned fields (null if not good) and error codes.
WITH trimmed AS (
    SELECT record_id, source_file,
        regexp_replace(coalesce(COLUMNS(['customer_id', 'customer_name', 'mobile_number', 'region']), ''),
            '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS 'raw_\0'
    FROM customer_feed
), cleaned AS (
    SELECT *,
        regexp_replace(raw_mobile_number, '[^0-9]', '', 'g') AS digits,
        if(starts_with(raw_customer_id, 'CUST-'), raw_customer_id, NULL) AS customer_id,
        if(length(raw_customer_name) >= 2, array_to_string([upper(word[1]) || lower(word[2:])
            FOR word IN regexp_split_to_array(raw_customer_name, '[\s\pZ\x0B\x85]+')], ' '), NULL) AS customer_name,
        CASE
            WHEN regexp_full_match(digits, '[6-9][0-9]{9}') THEN digits
            WHEN regexp_full_match(digits, '91[0-9]{10,11}') THEN digits[3:]
        END AS mobile_number,
        if(raw_region IN ('North', 'South', 'East', 'West', 'Central', 'Northeast'), raw_region, NULL) AS region
    FROM trimmed
    WHERE raw_customer_id || raw_customer_name || raw_mobile_number || raw_region <> ''
)
SELECT record_id, source_file, customer_id, customer_name, mobile_number, region,
    [if(field.raw = '', 'missing_', 'invalid_') || field.name FOR field IN [
        {name: 'customer_id', raw: raw_customer_id, bad: customer_id IS NULL},
        {name: 'customer_name', raw: raw_customer_name, bad: customer_name IS NULL},
        {name: 'mobile_number', raw: raw_mobile_number, bad: mobile_number IS NULL},
        {name: 'region', raw: raw_region, bad: region IS NULL}
    ] IF field.bad] AS errors
FROM cleaned
