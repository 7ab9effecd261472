-- uses: issue_measures, department_names
SELECT *, coalesce(listed_name, 'Unknown') AS department_name
FROM issue_measures LEFT JOIN department_names USING (issue_id)
