-- uses: dim_person
WITH fresh AS (
    SELECT unnest(owners).user AS person, 'Owner' AS role_type FROM issue_feed
    UNION ALL SELECT unnest(contributors).user, 'Contributor' FROM issue_feed
    UNION ALL SELECT modified_by_user, 'Modifier' FROM issue_feed
    UNION ALL SELECT struct_insert(unnest(events)."by", email := NULL::VARCHAR), 'EventActor' FROM issue_feed
), merged AS (
    SELECT user_id AS source_user_id, ifnull(max(user_name), 'Unknown') AS person_name,
        ifnull(max(user_email), 'Unknown') AS email,
        string_agg(DISTINCT role_type, ',' ORDER BY role_type) AS known_roles
    FROM (
        SELECT * FROM user_mentions
        UNION ALL
        SELECT person.id, person.friendly_name, person.email, role_type FROM fresh
    )
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT row_number() OVER (ORDER BY held.person_key NULLS LAST, merged.source_user_id) AS person_key, merged.*,
    CASE
        WHEN held.person_key IS NULL THEN 'inserted'
        WHEN (held.person_name, held.email, held.known_roles) = (merged.person_name, merged.email, merged.known_roles)
            THEN 'untouched'
        ELSE 'updated'
    END AS merge_action
FROM merged LEFT JOIN dim_person AS held USING (source_user_id)
