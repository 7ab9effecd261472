-- uses: latest_versions
WITH control AS (
    SELECT max(cutoff_at) AS mark FROM pull_runs WHERE run_status = 'succeeded'
), versions AS (
    SELECT *, coalesce(updated_at > (SELECT mark FROM control), true) AS is_pulled FROM issue_feed
), outcomes AS (
    SELECT issue_id, count(DISTINCT version_id) FILTER (is_pulled) AS versions_pulled,
        CASE WHEN bool_and(is_pulled) THEN 'inserted' WHEN bool_or(is_pulled) THEN 'updated' ELSE 'untouched' END
            AS merge_action
    FROM versions
    GROUP BY issue_id
)
SELECT issue_id, version_id, updated_at, title, issue_status.status AS source_status, versions_pulled, merge_action,
    coalesce((SELECT max(updated_at) FROM versions WHERE is_pulled), (SELECT mark FROM control)) AS new_mark
FROM latest_versions JOIN outcomes USING (issue_id)
