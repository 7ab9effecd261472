-- uses: issue_state_timeline
SELECT calendar_date, state_name, count(*) AS issues
FROM (
    SELECT state_name, unnest(generate_series(
        valid_from::DATE, coalesce(valid_to::DATE - 1, (SELECT max(event_ts)::DATE FROM trace_entries)), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM issue_state_timeline
)
GROUP BY ALL
