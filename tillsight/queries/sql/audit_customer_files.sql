WITH first_lines AS (
    SELECT file_id, coalesce(file_text, '') = '' AS is_empty,
        regexp_replace(coalesce(file_text, ''), '(?s)\r?\n.*', '') AS line
    FROM customer_files
), delimited AS (
    SELECT *, [',', ';', chr(9), '|'] AS marks, [len(string_split(line, mark)) FOR mark IN marks] AS cells
    FROM first_lines
), headers AS (
    SELECT *, list_position(cells, list_max(cells)) AS choice,
        [regexp_replace(cell, '(?s)^"(.*)"$', '\1') FOR cell IN string_split(line, marks[choice])] AS header
    FROM delimited
)
SELECT file_id,
    if(is_empty, NULL, ['comma', 'semicolon', 'tab', 'bar'][choice]) AS delimiter,
    [field FOR field IN ['customer_id', 'customer_name', 'mobile_number', 'region'] IF NOT list_contains(header, field)]
        AS missing_columns,
    CASE WHEN is_empty THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'accepted' END AS verdict
FROM headers
