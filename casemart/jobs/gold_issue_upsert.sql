-- uses: issue_measures, latest_versions
WITH agreed AS (
    SELECT issue_id FROM (SELECT DISTINCT * FROM src_issues) GROUP BY issue_id HAVING count(*) = 1
), merged AS (
    SELECT DISTINCT issue_id, title, issue_type, source_status, created_date, occurred_date, identified_date,
        resolution_date, owner_count, 'untouched' AS merge_action
    FROM issue_measures SEMI JOIN agreed USING (issue_id) ANTI JOIN latest_versions USING (issue_id)
    UNION ALL
    SELECT issue_id, title, issue_type, issue_status.status, instant(raised_at_timestamp)::DATE,
        instant(date_occurred)::DATE, instant(date_identified)::DATE,
        list_max([instant(entry.timestamp) FOR entry IN events IF entry.event = 'closed'])::DATE,
        coalesce(len(owners), 0), if(issue_id IN (SELECT issue_id FROM agreed), 'updated', 'inserted')
    FROM latest_versions
)
SELECT row_number() OVER (ORDER BY merge_action = 'inserted', issue_id) AS issue_key, issue_id,
    translate(title, '—–', '--') AS title, issue_type, ifnull(source_status, 'raised') AS current_status,
    created_date, identified_date, resolution_date, owner_count,
    greatest(identified_date - occurred_date, 0)::INT AS days_to_identify,
    greatest(resolution_date - identified_date, 0)::INT AS days_to_resolve,
    greatest(age, 0)::INT AS issue_age_days, current_status <> 'closed' AS is_open,
    if(is_open, age_label(age), 'Closed') AS age_bucket,
    merge_action
FROM (SELECT *, max(created_date) OVER () - identified_date AS age FROM merged)
