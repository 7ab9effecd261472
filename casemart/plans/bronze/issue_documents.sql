-- uses: judged_files
SELECT *, doc ->> 'Id' AS issue_id
FROM (
    SELECT delivery_id, file_path, landed_at, generate_subscripts(docs, 1) AS position, unnest(docs) AS doc
    FROM (SELECT *, json_extract(if(reason IS NULL, body, NULL), '$.issues[*]') AS docs FROM judged_files)
)
