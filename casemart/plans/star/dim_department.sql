SELECT rank() OVER (ORDER BY department_name) AS department_key, department_name,
    count(DISTINCT department_type_id) AS type_ids, count(DISTINCT issue_id) AS issues
FROM (SELECT * REPLACE (coalesce(department_name, 'Unknown') AS department_name) FROM src_departments)
GROUP BY department_name
