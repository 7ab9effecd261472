-- uses: unpack_issues, unpack_people, unpack_events
WITH people AS (
    SELECT user_id, rank() OVER (ORDER BY user_id) AS person_key
    FROM (
        SELECT user_id FROM unpack_people
        UNION SELECT modified_by_user_id FROM unpack_issues
        UNION SELECT triggered_by_user_id FROM unpack_events
    )
    WHERE user_id IS NOT NULL
), dated AS (
    SELECT *, instant(created_at)::DATE AS created_date, instant(date_occurred)::DATE AS occurred_date,
        instant(date_identified)::DATE AS identified_date,
        (
            SELECT max(instant(event_timestamp))::DATE FROM unpack_events
            WHERE unpack_events.issue_id = issue.issue_id AND event_name = 'closed'
        ) AS resolution_date,
        (SELECT count(*) FROM unpack_people WHERE unpack_people.issue_id = issue.issue_id AND role_type = 'Owner')
            AS owner_count,
        source_status IS DISTINCT FROM 'closed' AS is_open,
        md5(concat_ws('|', issue_id, title, issue_type, created_at, date_identified, date_occurred, impacts_customer,
            is_external_issue, source_status, modified_by_user_id)) AS content
    FROM unpack_issues AS issue
)
SELECT row_number() OVER (ORDER BY issue_id NULLS FIRST, content) AS issue_key, issue_id,
    (SELECT person_key FROM people WHERE user_id = modified_by_user_id) AS modified_by_person_key,
    created_date, occurred_date, identified_date, resolution_date,
    strftime(ifnull(created_date, DATE '1900-01-01'), '%Y%m%d')::INT AS created_date_key,
    translate(title, '—–', '--') AS title, issue_type, ifnull(source_status, 'raised') AS current_status,
    is_external_issue, impacts_customer, owner_count,
    greatest(identified_date - occurred_date, 0)::INT AS days_to_identify,
    greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve,
    greatest(age, 0)::INT AS issue_age_days, is_open, owner_count = 0 AS is_orphaned,
    if(is_open, age_label(age), 'Closed') AS age_bucket
FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM dated)
