-- uses: log_summaries
SELECT DISTINCT issue_id, source_status,
    CASE
        WHEN source_status <> 'closed' THEN if(last_event_name = 'closed', 'open_but_log_closed', NULL)
        WHEN resolution_ts IS NULL THEN 'closed_without_event'
        WHEN last_event_name <> 'closed' THEN 'closed_but_log_active'
    END AS conflict_kind,
    last_event_name, last_event_ts
FROM src_issues LEFT JOIN log_summaries USING (issue_id)
WHERE source_status IS NOT NULL AND conflict_kind IS NOT NULL
