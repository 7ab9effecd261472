WITH RECURSIVE owned AS MATERIALIZED (
    SELECT DISTINCT issue_id, user_id FROM src_owners WHERE user_id IS NOT NULL
), spread AS (
    -- Every user takes the least label on any of their issues, until no label changes.
    SELECT DISTINCT user_id, user_id AS least_id, true AS changed FROM owned
    UNION ALL
    SELECT user_id, min(issue_least), min(issue_least) < min(least_id)
    FROM (SELECT *, min(least_id) OVER (PARTITION BY issue_id) AS issue_least FROM spread JOIN owned USING (user_id))
    WHERE (SELECT bool_or(changed) FROM spread)
    GROUP BY user_id
), members AS (
    SELECT user_id, min(least_id) AS group_id FROM spread GROUP BY user_id
), sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_size, count(DISTINCT issue_id) AS group_issues
    FROM members JOIN owned USING (user_id)
    GROUP BY group_id
)
SELECT user_id, group_id, group_size, group_issues FROM members JOIN sizes USING (group_id)
