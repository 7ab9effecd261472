-- uses: people_links, dim_person
SELECT issue_id, person_key, role_type FROM people_links JOIN dim_person ON user_id = source_user_id
