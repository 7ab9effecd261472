-- uses: user_mentions
SELECT rank() OVER (ORDER BY user_id) AS person_key, user_id AS source_user_id,
    ifnull(max(user_name), 'Unknown') AS person_name, ifnull(max(user_email), 'Unknown') AS email,
    string_agg(DISTINCT role_type, ',' ORDER BY role_type) AS known_roles
FROM user_mentions
GROUP BY user_id
