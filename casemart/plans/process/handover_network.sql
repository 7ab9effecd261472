-- uses: timed_events
WITH passed AS (
    SELECT issue_id, lag(user_id) OVER touches AS from_user_id, user_id AS to_user_id,
        (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER touches)) / 86400e6 AS delay
    FROM (SELECT DISTINCT issue_id, event_ts, triggered_by_user_id AS user_id FROM timed_events)
    WHERE user_id IS NOT NULL
    WINDOW touches AS (PARTITION BY issue_id ORDER BY event_ts, user_id)
)
SELECT from_user_id, to_user_id, count(*) AS handovers, count(DISTINCT issue_id) AS issues, avg(delay) AS mean_days
FROM passed
WHERE from_user_id <> to_user_id
GROUP BY ALL
