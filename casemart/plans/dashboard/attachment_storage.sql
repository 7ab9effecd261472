WITH states AS (
    SELECT issue_id, if(bool_and(source_status IS NOT DISTINCT FROM 'closed'), 'closed', 'open') AS state
    FROM src_issues
    GROUP BY issue_id
)
SELECT coalesce(file_source, 'Unknown') AS file_source, coalesce(state, 'missing') AS issue_state,
    count(*) AS attachments, count(DISTINCT issue_id) AS issues,
    count(*) FILTER (file_size IS NULL OR file_size < 0) AS unknown_sizes,
    sum(greatest(file_size, 0))::BIGINT AS total_bytes, max(greatest(file_size, 0)) AS largest_bytes
FROM (SELECT DISTINCT * FROM src_attachments) LEFT JOIN states USING (issue_id)
GROUP BY 1, 2
