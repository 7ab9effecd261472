-- uses: issue_measures, people_links, dim_person
WITH states AS (
    SELECT issue_id, bool_or(is_open) AS is_open, bool_or(age_bucket = 'Critical (>30 Days)') AS is_critical
    FROM issue_measures
    GROUP BY issue_id
)
SELECT person_key, source_user_id, person_name, role_type, count(*) AS issues, count(*) FILTER (is_open) AS open_issues,
    count(*) FILTER (is_critical) AS critical_issues, sum(if(is_open, 1 / team_size, 0)) AS shared_load
FROM (SELECT *, count(*) OVER (PARTITION BY issue_id, role_type) AS team_size FROM people_links)
JOIN states USING (issue_id)
JOIN dim_person ON user_id = source_user_id
GROUP BY ALL
