-- uses: department_issues
SELECT month_end, department_name,
    age_label(month_end - identified_date) AS age_bucket,
    count(*) AS backlog
FROM (
    SELECT department_name, is_open, created_date, identified_date, resolution_date,
        unnest(generate_series(created_date, snapshot_date, INTERVAL 1 DAY))::DATE AS month_end
    FROM department_issues
)
WHERE month_end = last_day(month_end) AND (is_open OR greatest(created_date, resolution_date) > month_end)
GROUP BY ALL
