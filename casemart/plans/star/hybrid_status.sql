-- uses: log_summaries
SELECT issue_id, coalesce(source_status, last_event_name, 'raised') AS current_status,
    CASE WHEN source_status IS NOT NULL THEN 'source' WHEN last_event_name IS NOT NULL THEN 'event' ELSE 'default' END
        AS status_origin,
    last_event_name, last_event_ts
FROM src_issues LEFT JOIN log_summaries USING (issue_id)
