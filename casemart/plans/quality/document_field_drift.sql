-- uses: issue_documents
WITH known AS (
    SELECT true AS listed, unnest([
        'Id', 'Title', 'Type', 'RaisedAtTimestamp', 'DateIdentified', 'DateOccurred', 'Details', 'ImpactsCustomer',
        'IsExternalIssue', 'issueStatus', 'modifiedByUser', 'owners', 'contributors', 'departments', 'tags',
        'attachments', 'events', 'CustomAttributeData'
    ]) AS member_name
), members AS (
    SELECT delivery_id, landed_at, unnest(map_keys(content)) AS member_name, unnest(map_values(content)) AS cell
    FROM (SELECT *, json_transform(doc, '"MAP(VARCHAR, VARCHAR)"') AS content FROM issue_documents)
)
SELECT member_name, listed IS NOT NULL AS is_known, count(delivery_id) AS present_count,
    count(delivery_id) - count(cell) AS null_count,
    (SELECT count(*) FROM issue_documents) - count(delivery_id) AS absent_count,
    (SELECT count(DISTINCT delivery_id) FROM issue_documents) - count(DISTINCT delivery_id) AS files_without,
    min(landed_at) AS first_landed_at
FROM known FULL JOIN members USING (member_name)
GROUP BY member_name, listed
