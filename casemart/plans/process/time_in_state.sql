-- uses: issue_state_timeline, department_names
SELECT coalesce(listed_name, 'Unknown') AS department_name, state_name, count(valid_to) AS ended_periods,
    count(*) - count(valid_to) AS running_periods, avg(days_in_state) AS mean_days,
    list(days_in_state ORDER BY days_in_state NULLS LAST)[(count(valid_to) + 1) // 2] AS median_days,
    list(days_in_state ORDER BY days_in_state NULLS LAST)[(count(valid_to) * 9 + 9) // 10] AS p90_days
FROM issue_state_timeline LEFT JOIN department_names USING (issue_id)
GROUP BY 1, 2
