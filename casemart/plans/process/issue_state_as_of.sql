-- uses: issue_measures, trace_entries
WITH issues AS (
    SELECT *, snapshot_date - 180 AS as_of_date, as_of_date - identified_date AS age FROM issue_measures
), states AS (
    SELECT issue_id, last(event_name ORDER BY event_ts, event_name) AS last_name,
        max(event_ts::DATE) FILTER (event_name = 'closed') AS closed_on
    FROM trace_entries
    WHERE event_ts::DATE <= (SELECT max(as_of_date) FROM issues)
    GROUP BY issue_id
)
SELECT issue_id, as_of_date, coalesce(last_name, 'raised') AS state_name, closed_on AS resolution_date,
    greatest(age, 0)::INT AS issue_age_days,
    if(last_name = 'closed', 'Closed', age_label(age)) AS age_bucket
FROM issues LEFT JOIN states USING (issue_id)
WHERE created_date <= as_of_date
