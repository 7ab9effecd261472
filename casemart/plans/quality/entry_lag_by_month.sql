-- uses: issue_measures
SELECT date_trunc('month', created_date)::DATE AS month_start, count(*) AS issues, count(delay) AS lag_rows,
    avg(delay) AS mean_lag_days,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2]::INT AS median_lag_days,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 9 + 9) // 10]::INT AS p90_lag_days,
    count(*) FILTER (created_date > resolution_date) AS entered_after_resolution
FROM (SELECT *, created_date - identified_date AS delay FROM issue_measures)
WHERE created_date IS NOT NULL
GROUP BY month_start
