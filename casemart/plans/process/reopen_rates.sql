-- uses: trace_entries
WITH closed AS (
    SELECT min(event_ts) FILTER (event_name = 'closed') AS closed_ts,
        min(event_ts) FILTER (previous_name = 'closed' AND event_name <> 'closed') AS reopened_ts,
        count(*) FILTER (previous_name = 'closed' AND event_name <> 'closed') AS times
    FROM trace_entries
    GROUP BY issue_id
    HAVING closed_ts IS NOT NULL
)
SELECT date_trunc('month', closed_ts)::DATE AS month_start, count(*) AS closed_issues,
    count(reopened_ts) AS reopened_issues, count(reopened_ts) / count(*) AS reopen_rate,
    sum(times)::BIGINT AS reopenings,
    avg(epoch_us(reopened_ts) - epoch_us(closed_ts)) / 86400e6 AS mean_days_to_reopen
FROM closed
GROUP BY month_start
