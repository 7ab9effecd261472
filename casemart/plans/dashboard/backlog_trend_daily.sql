-- uses: issue_measures
WITH stays AS (
    SELECT type_name, created_date, if(is_open, NULL, greatest(created_date, resolution_date)) AS left_on,
        unnest(generate_series((SELECT min(created_date) FROM issue_measures), snapshot_date, INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM issue_measures
    WHERE created_date IS NOT NULL
)
SELECT calendar_date, type_name AS issue_type, count(*) FILTER (created_date = calendar_date) AS opened,
    count(*) FILTER (left_on = calendar_date) AS closed,
    count(*) FILTER (created_date <= calendar_date AND coalesce(left_on > calendar_date, true)) AS backlog
FROM stays
GROUP BY ALL
