-- uses: judged_files
SELECT date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS hour_start, count(*) AS deliveries,
    count(reason) AS malformed,
    coalesce(sum(json_array_length(if(reason IS NULL, body, NULL), '$.issues')), 0)::BIGINT AS document_count,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, count(*) > 10 AS is_burst, count(reason) > 0 AS needs_alert
FROM judged_files
GROUP BY hour_start
