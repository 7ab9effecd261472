-- uses: department_issues
WITH loads AS (
    SELECT department_name, user_id, count(DISTINCT issue_id) FILTER (is_open) AS open_issues
    FROM (SELECT DISTINCT issue_id, department_name, is_open FROM department_issues) JOIN src_owners USING (issue_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY department_name ORDER BY open_issues) AS place FROM loads
)
SELECT department_name, count(*) AS owners, count(*) FILTER (open_issues = 0) AS idle_owners,
    avg(open_issues) AS mean_load, max(open_issues) AS max_load,
    if(max_load = 0, 0,
        (2 * sum(place * open_issues) - (owners + 1) * sum(open_issues)) / (owners * sum(open_issues))) AS gini
FROM ranked
GROUP BY department_name
