-- uses: issue_measures, log_summaries, dim_person
WITH known_owners AS (
    SELECT issue_id, count(DISTINCT user_id) AS users FROM src_owners GROUP BY issue_id
), issues AS (
    SELECT *, coalesce(source_status, last_event_name, 'raised') AS status, ifnull(users, 0) AS owners
    FROM issue_measures LEFT JOIN log_summaries USING (issue_id) LEFT JOIN known_owners USING (issue_id)
)
SELECT row_number() OVER (ORDER BY issue_id, content) AS issue_key, issue_id, person_key AS modified_by_person_key,
    created_date, occurred_date, identified_date, resolution_date,
    strftime(ifnull(created_date, DATE '1900-01-01'), '%Y%m%d')::INT AS created_date_key,
    translate(title, '—–', '--') AS title, issue_type, status AS current_status, is_external_issue,
    impacts_customer, owners AS owner_count,
    if(raw_identify < 0, 0, raw_identify)::INT AS days_to_identify,
    if(raw_resolve < 0, 0, raw_resolve)::INT AS days_to_resolve,
    if(raw_age < 0, 0, raw_age)::INT AS issue_age_days,
    status <> 'closed' AS is_open, owners = 0 AS is_orphaned,
    if(status = 'closed', 'Closed', age_label(raw_age)) AS age_bucket
FROM issues LEFT JOIN dim_person ON source_user_id = modified_by_user_id
