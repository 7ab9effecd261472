-- uses: user_mentions
WITH shared AS (SELECT user_email FROM user_mentions GROUP BY ALL HAVING count(DISTINCT user_id) > 1)
SELECT user_id, count(*) AS mentions, count(DISTINCT user_name) AS name_count,
    count(DISTINCT mention.user_email) AS email_count, count(DISTINCT shared.user_email) AS shared_email_count
FROM user_mentions AS mention LEFT JOIN shared ON mention.user_email = shared.user_email
GROUP BY user_id
HAVING name_count > 1 OR email_count > 1 OR shared_email_count > 0
