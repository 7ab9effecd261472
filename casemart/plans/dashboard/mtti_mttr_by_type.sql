-- uses: issue_measures
SELECT type_name AS issue_type, count(*) AS issues, avg(days_to_identify) AS mtti_days,
    avg(days_to_resolve) AS mttr_days,
    count(*) FILTER (is_resolved) AS resolved_issues, avg(days_to_resolve) FILTER (is_resolved) AS mttr_resolved_days
FROM issue_measures
GROUP BY type_name
