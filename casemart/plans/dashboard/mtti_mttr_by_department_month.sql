-- uses: department_issues
SELECT department_name, date_trunc('month', created_date)::DATE AS month_start, count(*) AS issues,
    count(*) FILTER (is_open) AS open_issues, sum(1 / departments) AS weighted_issues,
    avg(days_to_identify) AS mtti_days, avg(days_to_resolve) AS mttr_days
FROM (SELECT *, count(DISTINCT department_name) OVER (PARTITION BY issue_id) AS departments FROM department_issues)
WHERE created_date IS NOT NULL
GROUP BY ALL
