-- uses: trace_entries
SELECT issue_id, row_number() OVER trace AS period_no, event_name AS state_name, event_ts AS valid_from,
    lead(event_ts) OVER trace AS valid_to, (epoch_us(valid_to) - epoch_us(event_ts)) / 86400e6 AS days_in_state
FROM trace_entries
WHERE event_name IS DISTINCT FROM previous_name
WINDOW trace AS (PARTITION BY issue_id ORDER BY event_ts, event_name)
