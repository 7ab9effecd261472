WITH cells AS (
    SELECT issue_id, unnest(['created_at', 'date_identified', 'date_occurred']) AS field_name,
        unnest([created_at, date_identified, date_occurred]) AS raw_text
    FROM src_issues
    UNION ALL
    SELECT issue_id, 'event_timestamp', event_timestamp FROM src_events
)
SELECT issue_id, field_name, raw_text,
    CASE
        WHEN raw_text IS NULL THEN 'missing'
        WHEN utc_ts IS NULL THEN 'unreadable'
        WHEN raw_text NOT LIKE '%-%' THEN 'epoch_ms'
        WHEN raw_text NOT LIKE '%:%' THEN 'date_only'
        WHEN raw_text LIKE '%Z' THEN 'zulu'
        WHEN raw_text LIKE '%:%:%:%' THEN 'offset'
        ELSE 'no_zone'
    END AS time_shape,
    utc_ts
FROM (SELECT *, instant(raw_text) AS utc_ts FROM cells)
