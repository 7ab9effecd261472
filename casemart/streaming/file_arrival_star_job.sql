-- uses: document_states
-- The keys are those of one batch; with several, they follow the order of arrival.
WITH people AS (
    SELECT id AS modifier_id, ifnull(max(name), 'Unknown') AS modifier_name,
        string_agg(DISTINCT role, ',' ORDER BY role) AS modifier_roles
    FROM (SELECT unnest(mentions, recursive := true) FROM document_states)
    GROUP BY id
), standing AS (
    SELECT * FROM document_states
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY changed_at DESC, change_id DESC, position DESC) = 1
)
SELECT issue_id, row_number() OVER (ORDER BY issue_id) AS issue_key,
    ifnull(source_status, 'raised') AS current_status, owner_count,
    greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve, greatest(age, 0)::INT AS issue_age_days,
    if(source_status = 'closed', 'Closed', age_label(age)) AS age_bucket, modifier_id, modifier_name, modifier_roles,
    ifnull(array_to_string(list_sort(list_distinct([m.id FOR m IN mentions IF m.role = 'Owner'])), ','), '')
        AS owner_ids,
    ifnull(array_to_string(list_sort(list_distinct([m.id FOR m IN mentions IF m.role = 'Contributor'])), ','), '')
        AS contributor_ids,
    department_links, attribute_rows
FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM standing) LEFT JOIN people USING (modifier_id)
