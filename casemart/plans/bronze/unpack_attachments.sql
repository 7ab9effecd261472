-- uses: issue_documents
SELECT issue_id, file ->> 'attachment_id' AS attachment_id, file ->> 'file_name' AS file_name,
    (file ->> 'size_bytes')::BIGINT AS file_size, file ->> 'source' AS file_source
FROM (SELECT issue_id, unnest(json_extract(doc, '$.attachments[*]')) AS file FROM issue_documents)
