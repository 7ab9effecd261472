-- Every issue row with all measures of the fact, and the raw durations before they are clamped.
WITH dated AS (
    SELECT *, instant(created_at)::DATE AS created_date, instant(date_occurred)::DATE AS occurred_date,
        instant(date_identified)::DATE AS identified_date,
        (
            SELECT max(instant(event_timestamp))::DATE FROM src_events
            WHERE src_events.issue_id = issue.issue_id AND event_name = 'closed'
        ) AS resolution_date,
        (SELECT count(*) FROM src_owners WHERE src_owners.issue_id = issue.issue_id) AS owner_count,
        md5(concat_ws('|', issue_id, title, issue_type, created_at, date_identified, date_occurred, impacts_customer,
            is_external_issue, source_status, modified_by_user_id)) AS content
    FROM src_issues AS issue
), raw AS (
    SELECT *, max(created_date) OVER () AS snapshot_date, identified_date - occurred_date AS raw_identify,
        resolution_date - identified_date AS raw_resolve, snapshot_date - identified_date AS raw_age,
        source_status IS DISTINCT FROM 'closed' AS is_open
    FROM dated
)
SELECT *, ifnull(source_status, 'raised') AS current_status, ifnull(issue_type, 'Unknown') AS type_name,
    if(raw_identify > 0, raw_identify, 0)::INT AS days_to_identify,
    if(raw_resolve > 0, raw_resolve, 0)::INT AS days_to_resolve,
    if(raw_age > 0, raw_age, 0)::INT AS issue_age_days,
    NOT is_open AND raw_resolve IS NOT NULL AS is_resolved, owner_count = 0 AS is_orphaned,
    if(is_open, age_label(raw_age), 'Closed') AS age_bucket
FROM raw
