-- uses: document_attributes
WITH standing AS (
    SELECT file_path, last(delivery_id ORDER BY landed_at, delivery_id) AS delivery_id, count(*) - 1 AS replaced,
        last(body ORDER BY landed_at, delivery_id) AS body
    FROM judged_files
    WHERE reason IS NULL
    GROUP BY file_path
)
SELECT file_path, delivery_id, replaced, len(json_extract(body, '$.issues[*]')) AS issue_rows,
    len(json_extract(body, '$.issues[*].owners[*]')) AS owner_rows,
    len(json_extract(body, '$.issues[*].contributors[*]')) AS contributor_rows,
    len(json_extract(body, '$.issues[*].departments[*]')) AS department_rows,
    len(json_extract(body, '$.issues[*].tags[*]')) AS tag_rows,
    len(json_extract(body, '$.issues[*].attachments[*]')) AS attachment_rows,
    len(json_extract(body, '$.issues[*].events[*]')) AS event_rows,
    (SELECT count(attribute_value) FROM document_attributes WHERE delivery_id = standing.delivery_id) AS attribute_rows
FROM standing
