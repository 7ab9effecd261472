-- uses: issue_measures
WITH issue_labels AS (
    SELECT issue_id, 'attribute' AS label_kind, attribute_key AS label_key, attribute_value AS label_value
    FROM src_custom_attributes
    UNION
    SELECT issue_id, 'tag', 'tag', tag_value FROM src_tags WHERE tag_value IS NOT NULL
)
SELECT label_kind, label_key, label_value, count(*) AS issues, count(*) FILTER (is_open) AS open_issues,
    avg(days_to_identify) AS mtti_days, avg(days_to_resolve) AS mttr_days
FROM issue_measures JOIN issue_labels USING (issue_id)
GROUP BY ALL
