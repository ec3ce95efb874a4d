SELECT logged_at, issue_type,
    [if(entry IS NULL, NULL, {
        detail_key: entry.detail_key,
        detail_value: CASE
            WHEN lower(entry.detail_key) IN ('password', 'token', 'key', 'secret') THEN '[MASKED]'
            WHEN lower(entry.detail_key) IN ('mobile_number', 'phone') THEN if(
                length(entry.detail_value) < 4, repeat('*', length(entry.detail_value)),
                entry.detail_value[:2] || repeat('*', length(entry.detail_value) - 4) || entry.detail_value[-2:])
            ELSE entry.detail_value
        END
    }) FOR entry IN details] AS details
FROM issue_reports
