WITH edits AS (
    SELECT issue_id, version_id, updated_at, coalesce(issue_status.status, 'raised') AS current_status,
        coalesce(array_to_string(list_sort(list_distinct([x.user.id FOR x IN owners])), ','), '') AS owner_ids
    FROM issue_feed
    QUALIFY row_number() OVER (PARTITION BY issue_id, updated_at ORDER BY version_id DESC) = 1
), changes AS (
    SELECT * FROM edits
    QUALIFY [current_status, owner_ids]
        IS DISTINCT FROM lag([current_status, owner_ids]) OVER (PARTITION BY issue_id ORDER BY updated_at)
)
SELECT issue_id, row_number() OVER in_time AS period_no, version_id, current_status, owner_ids,
    updated_at AS valid_from, lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY issue_id ORDER BY updated_at)
