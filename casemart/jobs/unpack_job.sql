-- uses: unpack_issues, unpack_people, unpack_departments, unpack_tags
-- uses: unpack_attachments, unpack_events, unpack_custom_attributes
WITH counts AS (
    SELECT 'src_issues' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_issues
    UNION ALL BY NAME
    SELECT 'src_owners' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (role_type)))
    FROM unpack_people WHERE role_type = 'Owner'
    UNION ALL BY NAME
    SELECT 'src_contributors' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (role_type)))
    FROM unpack_people WHERE role_type = 'Contributor'
    UNION ALL BY NAME
    SELECT 'src_departments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_departments
    UNION ALL BY NAME
    SELECT 'src_tags' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_tags
    UNION ALL BY NAME
    SELECT 'src_attachments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_attachments
    UNION ALL BY NAME
    SELECT 'src_events' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_events
    UNION ALL BY NAME
    SELECT 'src_custom_attributes' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM unpack_custom_attributes
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
