-- uses: issue_measures
WITH dates AS (
    SELECT unnest([created_date, occurred_date, identified_date, resolution_date]) AS seen FROM issue_measures
), calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS calendar_date FROM dates
    UNION
    SELECT DATE '1900-01-01'
)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date, year(calendar_date)::INT AS year_no,
    quarter(calendar_date)::INT AS quarter_no, month(calendar_date)::INT AS month_no, day(calendar_date)::INT AS day_no,
    week(calendar_date)::INT AS iso_week, isodow(calendar_date)::INT AS iso_weekday,
    isodow(calendar_date) > 5 AS is_weekend
FROM calendar
