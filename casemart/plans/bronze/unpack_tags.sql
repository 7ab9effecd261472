-- uses: issue_documents
SELECT issue_id, tag ->> '$' AS tag_value
FROM (SELECT issue_id, unnest(json_extract(doc, '$.tags[*]')) AS tag FROM issue_documents)
