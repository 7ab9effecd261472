SELECT issue_id, title, created_at, created_ts, copies,
    concat_ws(',',
        if(count(*) OVER (PARTITION BY issue_id) > 1, 'duplicate_id', NULL),
        if(created_at IS NULL, 'missing_created_at', if(created_ts IS NULL, 'unreadable_created_at', NULL)),
        if(title IS NULL, 'missing_title', NULL)) AS failed_rules,
    if(failed_rules = '', 'silver', 'quarantine') AS destination
FROM (SELECT *, instant(created_at) AS created_ts, count(*) AS copies FROM src_issues GROUP BY ALL)
