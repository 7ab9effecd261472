SELECT * FROM (SELECT *, instant(event_timestamp) AS event_ts FROM src_events) WHERE event_ts IS NOT NULL
