-- uses: document_attributes
SELECT attribute_key, count(*) AS document_count, count(*) - count(kind) AS null_count,
    coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS json_types,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    attribute_key NOT IN (SELECT attribute_key FROM src_custom_attributes) AS is_new
FROM (
    SELECT *,
        CASE
            WHEN value_type IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(value_type)
            WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type <> 'NULL' THEN 'number'
        END AS kind
    FROM document_attributes
)
GROUP BY attribute_key
