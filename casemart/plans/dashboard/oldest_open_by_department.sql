-- uses: department_issues
WITH ranked AS (
    SELECT department_name,
        row_number() OVER (PARTITION BY department_name ORDER BY max(issue_age_days) DESC, issue_id)::INT AS age_rank,
        issue_id, max(issue_age_days) AS issue_age_days
    FROM department_issues
    WHERE is_open
    GROUP BY department_name, issue_id
), owned AS (
    SELECT issue_id, string_agg(DISTINCT user_id, ',' ORDER BY user_id) AS ids FROM src_owners GROUP BY issue_id
)
SELECT ranked.*, coalesce(ids, '') AS owner_ids, owned.issue_id IS NULL AS is_orphaned
FROM ranked LEFT JOIN owned ON ranked.issue_id = owned.issue_id
WHERE age_rank <= 20
