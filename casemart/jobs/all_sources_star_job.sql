-- uses: silver_states, document_states, feed_attributes_to_rows
WITH states AS MATERIALIZED (
    SELECT *, 'bronze' AS origin FROM silver_states
    UNION ALL BY NAME
    SELECT * FROM document_states
    UNION ALL BY NAME
    SELECT issue_id, updated_at AS changed_at, 'feed' AS origin, version_id AS change_id,
        issue_status.status AS source_status, instant(raised_at_timestamp)::DATE AS created_date,
        instant(date_identified)::DATE AS identified_date, modified_by_user.id AS modifier_id,
        list_max([instant(entry.timestamp) FOR entry IN events IF entry.event = 'closed'])::DATE AS resolution_date,
        ifnull(len(owners), 0) AS owner_count,
        ifnull(list_unique([[d.type.department_type_id, d.type.name] FOR d IN departments]), 0)::BIGINT
            AS department_links,
        (SELECT count(*) FROM feed_attributes_to_rows a WHERE a.version_id = v.version_id) AS attribute_rows,
        list_concat(
            [{id: modified_by_user.id, name: modified_by_user.friendly_name, role: 'Modifier'}],
            [{id: p.user.id, name: p.user.friendly_name, role: 'Owner'} FOR p IN owners],
            [{id: p.user.id, name: p.user.friendly_name, role: 'Contributor'} FOR p IN contributors],
            [{id: e."by".id, name: e."by".friendly_name, role: 'EventActor'} FOR e IN events]
        ) AS mentions
    FROM issue_feed v
    WHERE title IS NOT NULL AND created_date IS NOT NULL
), people AS (
    SELECT id AS modifier_id, ifnull(max(name), 'Unknown') AS modifier_name,
        string_agg(DISTINCT role, ',' ORDER BY role) AS modifier_roles,
        row_number() OVER (ORDER BY min(origin) <> 'bronze', id) AS modified_by_person_key
    FROM (SELECT origin, unnest(mentions, recursive := true) FROM states)
    WHERE id IS NOT NULL
    GROUP BY id
), standing AS (
    SELECT *, min(origin) OVER (PARTITION BY issue_id) <> 'bronze' AS is_new FROM states
    QUALIFY row_number() OVER (
        PARTITION BY issue_id ORDER BY changed_at DESC NULLS LAST, origin = 'feed' DESC, change_id DESC, position DESC
    ) = 1
)
SELECT issue_id, row_number() OVER (ORDER BY is_new, issue_id) AS issue_key,
    ifnull(source_status, 'raised') AS current_status, owner_count,
    greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve, greatest(age, 0)::INT AS issue_age_days,
    if(source_status = 'closed', 'Closed', age_label(age)) AS age_bucket, modifier_id, modifier_name, modifier_roles,
    ifnull(array_to_string(list_sort(list_distinct([m.id FOR m IN mentions IF m.role = 'Owner'])), ','), '')
        AS owner_ids,
    ifnull(array_to_string(list_sort(list_distinct([m.id FOR m IN mentions IF m.role = 'Contributor'])), ','), '')
        AS contributor_ids,
    department_links, attribute_rows, modified_by_person_key, origin
FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM standing) LEFT JOIN people USING (modifier_id)
