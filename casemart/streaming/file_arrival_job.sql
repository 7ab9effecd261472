-- uses: issue_documents
WITH fields AS (
    SELECT *, doc ->> 'Title' AS title, doc ->> 'RaisedAtTimestamp' AS created_at,
        doc ->> 'DateOccurred' AS occurred_at,
        doc ->> 'DateIdentified' AS identified_at,
        json_transform(doc -> 'events', '[{"event": "VARCHAR", "timestamp": "VARCHAR"}]') AS entries
    FROM issue_documents
), newest AS (
    SELECT *, instant(created_at)::DATE AS created_date, instant(occurred_at)::DATE AS occurred_date,
        instant(identified_at)::DATE AS identified_date,
        list_max([instant(entry.timestamp) FOR entry IN entries IF entry.event = 'closed'])::DATE AS resolution_date
    FROM fields
    WHERE issue_id IS NOT NULL AND title IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY landed_at DESC, delivery_id DESC, position DESC) = 1
)
SELECT issue_id, delivery_id, translate(title, '—–', '--') AS title, doc ->> 'Type' AS issue_type,
    ifnull(doc ->> '$.issueStatus.Status', 'raised') AS current_status, created_date, identified_date, resolution_date,
    len(json_extract(doc, '$.owners[*]')) AS owner_count,
    greatest(identified_date - occurred_date, 0)::INT AS days_to_identify,
    greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve,
    greatest(age, 0)::INT AS issue_age_days, current_status <> 'closed' AS is_open,
    if(is_open, age_label(age), 'Closed') AS age_bucket
FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM newest)
