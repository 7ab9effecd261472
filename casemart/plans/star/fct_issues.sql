-- uses: issue_measures, dim_person
SELECT row_number() OVER (ORDER BY issue_id, content) AS issue_key, issue_id,
    (SELECT person_key FROM dim_person WHERE source_user_id = modified_by_user_id) AS modified_by_person_key,
    created_date, occurred_date, identified_date, resolution_date,
    strftime(ifnull(created_date, DATE '1900-01-01'), '%Y%m%d')::INT AS created_date_key,
    translate(title, '—–', '--') AS title, issue_type, current_status, is_external_issue, impacts_customer,
    owner_count, days_to_identify, days_to_resolve, issue_age_days, is_open, is_orphaned, age_bucket
FROM issue_measures
