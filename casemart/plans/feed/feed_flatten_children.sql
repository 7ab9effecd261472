-- uses: distinct_versions
WITH lists AS (
    SELECT version_id, issue_id,
        unnest(['owners', 'contributors', 'departments', 'tags', 'attachments', 'events']) AS array_name,
        unnest([
            [x.user.id FOR x IN owners], [x.user.id FOR x IN contributors], [x.type.name FOR x IN departments],
            tags, [x.file_name FOR x IN attachments], [x.event FOR x IN events]
        ]) AS items
    FROM distinct_versions
)
SELECT version_id, issue_id, array_name, generate_subscripts(items, 1)::INT AS element_no, unnest(items) AS child_value
FROM lists
UNION ALL
SELECT version_id, issue_id, array_name, 0, NULL FROM lists WHERE coalesce(len(items), 0) = 0
