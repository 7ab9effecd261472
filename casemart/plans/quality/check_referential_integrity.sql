-- uses: dim_person
WITH children AS (
    SELECT 'src_issues' AS child_table, list(modified_by_user_id) AS ids FROM src_issues
    UNION ALL SELECT 'src_owners', list(issue_id) FROM src_owners
    UNION ALL SELECT 'src_contributors', list(issue_id) FROM src_contributors
    UNION ALL SELECT 'src_departments', list(issue_id) FROM src_departments
    UNION ALL SELECT 'src_tags', list(issue_id) FROM src_tags
    UNION ALL SELECT 'src_attachments', list(issue_id) FROM src_attachments
    UNION ALL SELECT 'src_events', list(issue_id) FROM src_events
    UNION ALL SELECT 'src_custom_attributes', list(issue_id) FROM src_custom_attributes
), pointers AS (
    SELECT child_table, if(child_table = 'src_issues', 'dim_person', 'src_issues') AS parent_table,
        unnest(coalesce(ids, [NULL])) AS id
    FROM children
), parents AS (
    SELECT 'src_issues' AS parent_table, issue_id AS id, true AS found FROM src_issues
    UNION
    SELECT 'dim_person', source_user_id, true FROM dim_person
)
SELECT child_table, parent_table, count(id) AS rows_checked, count(id) FILTER (found IS NULL) AS rows_failing,
    count(DISTINCT id) FILTER (found IS NULL) AS ids_missing, rows_failing = 0 AS passed
FROM pointers LEFT JOIN parents USING (parent_table, id)
GROUP BY child_table, parent_table
