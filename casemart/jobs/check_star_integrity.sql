-- uses: fct_issues, dim_date, bridge_issue_people, bridge_issue_departments, fct_issue_attributes
WITH links(child_table, parent_table, id, has_parent) AS (
    SELECT 'bridge_issue_people', 'fct_issues', issue_id, issue_id IN (SELECT issue_id FROM fct_issues)
    FROM bridge_issue_people
    UNION ALL
    SELECT 'bridge_issue_departments', 'fct_issues', issue_id, issue_id IN (SELECT issue_id FROM fct_issues)
    FROM bridge_issue_departments
    UNION ALL
    SELECT 'fct_issue_attributes', 'fct_issues', issue_id, issue_id IN (SELECT issue_id FROM fct_issues)
    FROM fct_issue_attributes
    UNION ALL
    SELECT 'bridge_issue_people', 'dim_person', person_key::VARCHAR, person_key IN (SELECT person_key FROM dim_person)
    FROM bridge_issue_people
    UNION ALL
    SELECT 'fct_issues', 'dim_person', modified_by_person_key::VARCHAR,
        modified_by_person_key IN (SELECT person_key FROM dim_person)
    FROM fct_issues
    UNION ALL
    SELECT 'fct_issues', 'dim_date', created_date_key::VARCHAR, created_date_key IN (SELECT date_key FROM dim_date)
    FROM fct_issues
), relationships(child_table, parent_table) AS (
    VALUES ('bridge_issue_people', 'fct_issues'), ('bridge_issue_departments', 'fct_issues'),
        ('fct_issue_attributes', 'fct_issues'), ('bridge_issue_people', 'dim_person'), ('fct_issues', 'dim_person'),
        ('fct_issues', 'dim_date')
)
SELECT child_table, parent_table, count(id) AS rows_checked, count(id) FILTER (NOT has_parent) AS rows_failing,
    count(DISTINCT id) FILTER (NOT has_parent) AS ids_missing, rows_failing = 0 AS passed
FROM relationships LEFT JOIN links USING (child_table, parent_table)
GROUP BY child_table, parent_table
