-- uses: listed_people
SELECT DISTINCT issue_id, user_id, role_type
FROM listed_people SEMI JOIN src_issues USING (issue_id)
WHERE user_id IS NOT NULL
