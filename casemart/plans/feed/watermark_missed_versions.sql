-- uses: distinct_versions, latest_versions
SELECT *, version_id IN (SELECT version_id FROM latest_versions) AS is_latest
FROM (
    SELECT version_id, issue_id, updated_at, visible_at,
        (SELECT min(cutoff_at) FROM pull_runs WHERE run_status = 'succeeded' AND cutoff_at >= updated_at) AS due_at
    FROM distinct_versions
)
WHERE visible_at > due_at
