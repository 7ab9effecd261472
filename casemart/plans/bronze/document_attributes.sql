-- uses: issue_documents
SELECT delivery_id, file_path, landed_at, position, issue_id, member.key AS attribute_key,
    member.value ->> '$' AS attribute_value, json_type(member.value) AS value_type
FROM (
    SELECT *, unnest(map_entries(json_transform(doc -> 'CustomAttributeData', '"MAP(VARCHAR, JSON)"'))) AS member
    FROM issue_documents
)
