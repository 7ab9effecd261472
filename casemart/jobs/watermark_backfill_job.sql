-- uses: watermark_missed_versions
WITH due AS (
    SELECT *, version_id IN (SELECT version_id FROM watermark_missed_versions) AS is_missed
    FROM distinct_versions
    WHERE updated_at <= (SELECT max(cutoff_at) FROM pull_runs WHERE run_status = 'succeeded')
), histories AS (
    SELECT issue_id, count(*) FILTER (is_missed) AS versions_backfilled,
        last(version_id ORDER BY updated_at, version_id) FILTER (NOT is_missed) AS previous_version_id
    FROM due
    GROUP BY issue_id
)
SELECT issue_id, version_id, updated_at, title, issue_status.status AS source_status, previous_version_id,
    versions_backfilled,
    CASE WHEN previous_version_id IS NULL THEN 'inserted' WHEN previous_version_id = version_id THEN 'untouched'
        ELSE 'updated' END AS merge_action
FROM due JOIN histories USING (issue_id)
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY updated_at DESC, version_id DESC) = 1
