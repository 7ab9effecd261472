-- uses: silver_validation_job, listed_people
-- Each issue that passes the gate, with what the marts take from it and its child rows.
SELECT issue_id, source_status, instant(created_at)::DATE AS created_date,
    instant(date_identified)::DATE AS identified_date, modified_by_user_id AS modifier_id,
    (SELECT max(instant(event_timestamp))::DATE FROM src_events e WHERE e.issue_id = i.issue_id AND event_name = 'closed')
        AS resolution_date,
    (SELECT count(*) FROM src_owners o WHERE o.issue_id = i.issue_id) AS owner_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM src_departments) d WHERE d.issue_id = i.issue_id) AS department_links,
    (SELECT count(*) FROM src_custom_attributes a WHERE a.issue_id = i.issue_id) AS attribute_rows,
    list_concat(
        [{id: modified_by_user_id, name: modified_by_name, role: 'Modifier'}],
        (SELECT list({id: user_id, name: user_name, role: role_type}) FROM listed_people p WHERE p.issue_id = i.issue_id),
        (
            SELECT list({id: triggered_by_user_id, name: triggered_by_name, role: 'EventActor'})
            FROM src_events e WHERE e.issue_id = i.issue_id
        )
    ) AS mentions
FROM (SELECT DISTINCT * FROM src_issues) i
WHERE issue_id IN (SELECT issue_id FROM silver_validation_job WHERE destination = 'silver')
