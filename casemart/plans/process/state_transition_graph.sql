-- uses: trace_entries
SELECT from_state, to_state, count(*) AS step_count, count(DISTINCT issue_id) AS issues,
    count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS step_share, avg(days_to_next) AS mean_days
FROM (
    SELECT issue_id, event_name AS from_state, coalesce(next_name, '(end)') AS to_state, days_to_next FROM trace_entries
    UNION ALL
    SELECT issue_id, '(start)', event_name, NULL FROM trace_entries WHERE previous_name IS NULL
)
GROUP BY from_state, to_state
