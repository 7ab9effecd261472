-- uses: issue_documents
SELECT issue_id, role_type, person ->> '$.user.Id' AS user_id, person ->> '$.user.FriendlyName' AS user_name,
    person ->> '$.user.Email' AS user_email
FROM (
    SELECT issue_id, 'Owner' AS role_type, unnest(json_extract(doc, '$.owners[*]')) AS person FROM issue_documents
    UNION ALL
    SELECT issue_id, 'Contributor', unnest(json_extract(doc, '$.contributors[*]')) FROM issue_documents
)
