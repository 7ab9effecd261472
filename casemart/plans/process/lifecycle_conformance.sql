-- uses: trace_entries
SELECT issue_id, count(*) AS entries, bool_or(starts_badly) AS bad_start,
    count(*) FILTER (is_raised_again) AS raised_again,
    count(*) FILTER (follows_close) AS after_close,
    min(event_ts) FILTER (starts_badly OR is_raised_again OR follows_close) AS first_violation_ts
FROM (
    SELECT *, previous_name IS NULL AND event_name <> 'raised' AS starts_badly,
        previous_name IS NOT NULL AND event_name = 'raised' AS is_raised_again,
        previous_name = 'closed' AND event_name <> 'reopened' AS follows_close
    FROM trace_entries
)
GROUP BY issue_id
HAVING first_violation_ts IS NOT NULL
