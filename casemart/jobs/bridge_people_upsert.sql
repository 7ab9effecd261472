-- uses: people_links, latest_versions
WITH fresh AS (
    SELECT * FROM (
        SELECT issue_id, unnest(owners).user.id AS user_id, 'Owner' AS role_type, true AS is_fresh FROM latest_versions
        UNION
        SELECT issue_id, unnest(contributors).user.id, 'Contributor', true FROM latest_versions
    )
    WHERE user_id IS NOT NULL
)
SELECT issue_id, user_id, role_type,
    CASE
        WHEN is_held AND is_fresh THEN 'confirmed'
        WHEN is_fresh THEN 'inserted'
        WHEN issue_id IN (SELECT issue_id FROM latest_versions) THEN 'deleted'
        ELSE 'untouched'
    END AS merge_action
FROM (SELECT *, true AS is_held FROM people_links) FULL JOIN fresh USING (issue_id, user_id, role_type)
