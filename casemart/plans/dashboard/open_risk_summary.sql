-- uses: issue_measures
SELECT detail_level, if(detail_level >= 1, type_name, '(all)') AS issue_type,
    if(detail_level >= 2, current_status, '(all)') AS current_status,
    if(detail_level >= 3, age_bucket, '(all)') AS age_bucket,
    count(*) AS open_issues, count(*) FILTER (is_orphaned) AS orphaned,
    count(*) FILTER (impacts_customer) AS customer_impacting, count(*) FILTER (is_external_issue) AS external_issues,
    avg(issue_age_days) AS mean_age_days, max(issue_age_days) AS max_age_days
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM issue_measures WHERE is_open)
GROUP BY 1, 2, 3, 4
