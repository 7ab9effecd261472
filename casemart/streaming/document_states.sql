-- uses: issue_documents
-- Each valid document, in the form of silver_states.
WITH fields AS (
    SELECT *, doc ->> 'RaisedAtTimestamp' AS created_at, doc ->> 'DateIdentified' AS identified_at,
        json_transform(doc -> 'events', '[{"event": "VARCHAR", "timestamp": "VARCHAR"}]') AS entries
    FROM issue_documents
)
SELECT issue_id, landed_at AS changed_at, 'file' AS origin, delivery_id AS change_id, position,
    doc ->> '$.issueStatus.Status' AS source_status, instant(created_at)::DATE AS created_date,
    instant(identified_at)::DATE AS identified_date, doc ->> '$.modifiedByUser.Id' AS modifier_id,
    list_max([instant(entry.timestamp) FOR entry IN entries IF entry.event = 'closed'])::DATE AS resolution_date,
    len(json_extract(doc, '$.owners[*]')) AS owner_count,
    list_unique([
        [d ->> '$.type.DepartmentTypeId', d ->> '$.type.Name'] FOR d IN json_extract(doc, '$.departments[*]')
    ])::BIGINT AS department_links,
    ifnull(list_count(map_values(json_transform(doc -> 'CustomAttributeData', '"MAP(VARCHAR, VARCHAR)"'))), 0)
        AS attribute_rows,
    [
        {id: m.person ->> 'Id', name: m.person ->> 'FriendlyName', role: m.role}
        FOR m IN list_concat(
            [{person: json_extract(doc, '$.modifiedByUser'), role: 'Modifier'}],
            [{person: p, role: 'Owner'} FOR p IN json_extract(doc, '$.owners[*].user')],
            [{person: p, role: 'Contributor'} FOR p IN json_extract(doc, '$.contributors[*].user')],
            [{person: p, role: 'EventActor'} FOR p IN json_extract(doc, '$.events[*].by')]
        )
    ] AS mentions
FROM fields
WHERE issue_id IS NOT NULL AND (doc ->> 'Title') IS NOT NULL AND created_date IS NOT NULL
