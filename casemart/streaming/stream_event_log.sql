-- uses: unpack_events
SELECT DISTINCT issue_id, event_name, instant(event_timestamp) AS event_ts, triggered_by_user_id, carrier
FROM unpack_events
WHERE issue_id IS NOT NULL AND event_ts IS NOT NULL
