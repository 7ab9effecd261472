-- uses: normalize_timestamps
SELECT field_name, time_shape, count(*) AS cell_count,
    count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS field_share,
    min(utc_ts) AS earliest_ts, max(utc_ts) AS latest_ts,
    count(*) FILTER (time_shape = 'offset' AND strftime(utc_ts, '%Y-%m-%d') <> raw_text[:10]) AS day_shifted
FROM normalize_timestamps
GROUP BY field_name, time_shape
