-- uses: listed_people
SELECT * FROM (
    SELECT user_id, user_name, user_email, role_type FROM listed_people
    UNION ALL
    SELECT modified_by_user_id, modified_by_name, modified_by_email, 'Modifier' FROM src_issues
    UNION ALL
    SELECT triggered_by_user_id, triggered_by_name, NULL, 'EventActor' FROM src_events
)
WHERE user_id IS NOT NULL
