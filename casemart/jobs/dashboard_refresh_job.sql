-- uses: issue_measures
WITH loads AS (
    SELECT count(DISTINCT issue_id) AS owned
    FROM src_owners JOIN issue_measures USING (issue_id)
    WHERE is_open AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT max(created_date) AS snapshot_date, count(*) AS issues, count(*) FILTER (is_open) AS open_issues,
    count(*) FILTER (age_bucket = 'Critical (>30 Days)') AS critical_open,
    count(*) FILTER (is_open AND is_orphaned) AS orphaned_open,
    count(*) FILTER (is_open AND impacts_customer) AS customer_impact_open,
    avg(days_to_identify) AS mtti_days, avg(days_to_resolve) AS mttr_days,
    (SELECT count(*) FROM loads) AS busy_owners, (SELECT coalesce(max(owned), 0) FROM loads) AS max_owner_load
FROM issue_measures
