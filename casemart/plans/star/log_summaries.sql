-- uses: timed_events
SELECT issue_id, count(*) AS event_rows, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    last(event_name ORDER BY event_ts, event_name) AS last_event_name,
    max(event_ts) FILTER (event_name = 'closed') AS resolution_ts
FROM timed_events
WHERE event_name IS NOT NULL
GROUP BY issue_id
