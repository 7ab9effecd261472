SELECT DISTINCT issue_id, department_name AS listed_name FROM src_departments WHERE department_name IS NOT NULL
