-- uses: timed_events
SELECT *, lag(event_name) OVER trace AS previous_name, lead(event_name) OVER trace AS next_name,
    (epoch_us(lead(event_ts) OVER trace) - epoch_us(event_ts)) / 86400e6 AS days_to_next
FROM (SELECT DISTINCT issue_id, event_ts, event_name FROM timed_events WHERE event_name IS NOT NULL)
WINDOW trace AS (PARTITION BY issue_id ORDER BY event_ts, event_name)
