-- uses: distinct_versions
SELECT version_id, issue_id, updated_at, title, ifnull(issue_status.status, 'raised') AS current_status,
    (make_timestamp(epoch_us(updated_at))::DATE - instant(date_identified)::DATE)::INT AS age_days,
    CASE WHEN custom_attribute_data.severity = 'critical' THEN 'severity'
        WHEN coalesce(age_days > 30, true) THEN 'age' END
        AS reason
FROM distinct_versions
WHERE issue_type = 'risk_event' AND current_status <> 'closed' AND reason IS NOT NULL
