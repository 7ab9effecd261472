-- uses: distinct_versions
SELECT version_id, issue_id, member.key AS attribute_key, member.value AS attribute_value
FROM (
    SELECT version_id, issue_id,
        unnest(map_entries(json_transform(to_json(custom_attribute_data), '"MAP(VARCHAR, VARCHAR)"'))) AS member
    FROM distinct_versions
)
WHERE member.value IS NOT NULL
