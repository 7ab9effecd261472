-- uses: latest_versions
SELECT user_id, count(*) AS issues, count(*) FILTER (is_open) AS open_issues,
    count(*) FILTER (is_open AND impacts_customer) AS customer_impacting
FROM (
    SELECT unnest(list_distinct([x.user.id FOR x IN owners])) AS user_id,
        issue_status.status IS DISTINCT FROM 'closed' AS is_open, impacts_customer
    FROM latest_versions
)
GROUP BY user_id
