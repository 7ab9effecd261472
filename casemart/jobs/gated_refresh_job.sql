-- uses: silver_states
WITH people AS (
    SELECT id, row_number() OVER (ORDER BY id) AS person_key
    FROM (SELECT DISTINCT unnest(mentions).id AS id FROM silver_states)
    WHERE id IS NOT NULL
), published AS (
    SELECT *, row_number() OVER (ORDER BY issue_id) AS issue_key,
        greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve, greatest(age, 0)::INT AS issue_age_days,
        if(source_status = 'closed', 'Closed', age_label(age)) AS age_bucket,
        list_unique([m.role || m.id FOR m IN mentions IF m.role IN ('Owner', 'Contributor')])::BIGINT AS links
    FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM silver_states)
), ids AS (
    SELECT issue_id, bool_or(is_issue) AS has_issue, count(*) FILTER (NOT is_issue) AS child_rows
    FROM (
        SELECT issue_id, true AS is_issue FROM src_issues
        UNION ALL SELECT issue_id, false FROM listed_people
        UNION ALL SELECT issue_id, false FROM src_departments
        UNION ALL SELECT issue_id, false FROM src_events
        UNION ALL SELECT issue_id, false FROM src_custom_attributes
    )
    GROUP BY issue_id
)
SELECT issue_id,
    CASE WHEN issue_key IS NOT NULL THEN 'published' WHEN has_issue THEN 'quarantined' ELSE 'no_issue' END AS outcome,
    if(issue_key IS NULL, child_rows, 0) AS child_rows_held, issue_key,
    (SELECT person_key FROM people WHERE id = modifier_id) AS modified_by_person_key,
    owner_count, days_to_resolve, issue_age_days, age_bucket, ifnull(links, 0) AS people_links,
    ifnull(department_links, 0) AS department_links, ifnull(attribute_rows, 0) AS attribute_rows
FROM ids LEFT JOIN published USING (issue_id)
