-- uses: trace_entries
WITH paths AS (
    SELECT string_agg(event_name, '>' ORDER BY event_ts, event_name) FILTER (event_name IS DISTINCT FROM previous_name)
            AS variant,
        (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 86400e6 AS duration
    FROM trace_entries
    GROUP BY issue_id
)
SELECT variant, count(*) AS issues, count(*) / (SELECT count(*) FROM paths) AS issue_share, avg(duration) AS mean_days,
    row_number() OVER (ORDER BY count(*) DESC, variant) AS variant_rank
FROM paths
GROUP BY variant
HAVING count(*) > 1
