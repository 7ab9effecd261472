-- uses: trace_entries
WITH RECURSIVE estimates AS (
    SELECT DISTINCT 0 AS step, event_name AS state_name, 0::DOUBLE AS expected_days FROM trace_entries
    UNION ALL
    SELECT step + 1, state_name, coalesce(mean_days, 0)
    FROM estimates LEFT JOIN (
        SELECT event_name, avg(days_to_next + expected_days) AS mean_days
        FROM trace_entries JOIN estimates ON next_name = state_name
        WHERE event_name <> 'closed'
        GROUP BY event_name
    ) ON state_name = event_name
    WHERE step < 30
)
SELECT issue_id, state_name, event_ts AS state_ts, expected_days
FROM trace_entries JOIN estimates ON event_name = state_name
WHERE step = 30 AND next_name IS NULL AND event_name <> 'closed'
