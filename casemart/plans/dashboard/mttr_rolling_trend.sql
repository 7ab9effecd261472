-- uses: issue_measures
WITH resolved AS (
    SELECT * FROM issue_measures WHERE is_resolved
), calendar AS (
    SELECT unnest(generate_series(min(resolution_date), max(resolution_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM resolved
)
SELECT calendar_date, count(*) FILTER (resolution_date = calendar_date) AS resolved_today,
    count(resolution_date) AS resolved_30d, avg(days_to_resolve) AS mttr_30d
FROM calendar LEFT JOIN resolved ON resolution_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY calendar_date
