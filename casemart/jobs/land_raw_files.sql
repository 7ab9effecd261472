SELECT delivery_id, file_path, make_timestamp(epoch_us(landed_at))::DATE AS landed_date, strlen(body) AS byte_count,
    sha256(body) AS body_sha256,
    CASE
        WHEN row_number() OVER arrivals = 1 THEN 'first'
        WHEN body IS NOT DISTINCT FROM lag(body) OVER arrivals THEN 'same'
        ELSE 'changed'
    END AS delivery_kind
FROM issue_files
WINDOW arrivals AS (PARTITION BY file_path ORDER BY landed_at, delivery_id)
