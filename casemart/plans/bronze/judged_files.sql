SELECT *,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        -- DuckDB lets trailing commas, NaN and Infinity pass, which JSON does not allow.
        WHEN NOT json_valid(body)
            OR regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN 'invalid_json'
        WHEN json_type(try_cast(body AS JSON), '$.issues') IS DISTINCT FROM 'ARRAY' THEN 'no_issues_array'
    END AS reason
FROM issue_files
