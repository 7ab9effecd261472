-- uses: dim_person, fct_issues, bridge_issue_people, bridge_issue_departments, fct_issue_attributes
WITH marts AS (
    SELECT 'dim_person' AS mart_name, coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM dim_person
    UNION ALL BY NAME
    SELECT 'fct_issues' AS mart_name, coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM fct_issues
    UNION ALL BY NAME
    SELECT 'bridge_issue_people' AS mart_name, coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM bridge_issue_people
    UNION ALL BY NAME
    SELECT 'bridge_issue_departments' AS mart_name, coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0"
    FROM bridge_issue_departments
    UNION ALL BY NAME
    SELECT 'fct_issue_attributes' AS mart_name,
        coalesce(list(COLUMNS(*)::VARCHAR), []) AS "\0" FROM fct_issue_attributes
)
SELECT mart_name, column_name, len(cells) AS row_count, len(cells) - list_count(cells) AS null_count,
    CASE WHEN NOT regexp_matches(column_name, '(person|issue|date)_key$|_date$|^is_|days|owner_count|impacts_customer')
        THEN coalesce(list_sum([length(cell) FOR cell IN cells]), 0)::BIGINT
    END AS char_count
FROM (UNPIVOT marts ON COLUMNS(* EXCLUDE (mart_name)) INTO NAME column_name VALUE cells)
