-- uses: latest_versions
SELECT issue_id, department_type_id, department_name,
    CASE
        WHEN bool_or(is_fresh) THEN if(bool_and(is_fresh), 'inserted', 'confirmed')
        WHEN issue_id IN (SELECT issue_id FROM latest_versions) THEN 'deleted'
        ELSE 'untouched'
    END AS merge_action
FROM (
    SELECT *, false AS is_fresh FROM src_departments
    UNION ALL
    SELECT issue_id, listed.type.department_type_id, listed.type.name, true
    FROM (SELECT issue_id, unnest(departments) AS listed FROM latest_versions)
)
GROUP BY issue_id, department_type_id, department_name
