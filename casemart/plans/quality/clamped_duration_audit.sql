-- uses: issue_measures
SELECT type_name AS issue_type, measure_name, count(*) - count(raw) AS unknown_rows,
    count(*) FILTER (raw < 0) AS negative_rows, count(*) FILTER (raw = 0) AS zero_rows,
    count(*) FILTER (raw > 0) AS positive_rows, min(raw)::INT AS lowest_days,
    avg(if(raw > 0, raw, 0)) AS mean_reported, avg(raw) FILTER (raw >= 0) AS mean_valid
FROM (
    SELECT type_name, unnest(['days_to_identify', 'days_to_resolve', 'issue_age_days']) AS measure_name,
        unnest([raw_identify, raw_resolve, raw_age]) AS raw
    FROM issue_measures
)
GROUP BY ALL
