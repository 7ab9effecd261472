SELECT issue_id, severity, root_cause, service_area,
    if(regexp_full_match(accounts, '[0-9]{1,18}'), try_cast(accounts AS BIGINT), NULL) AS accounts_affected,
    if(regexp_full_match(loss, '-?[0-9]+(\.[0-9]+)?'), try_cast(loss AS DOUBLE), NULL) AS loss_amount,
    CASE notified WHEN 'true' THEN true WHEN 'false' THEN false END AS board_notified
FROM (
    SELECT issue_id,
        max(attribute_value) FILTER (attribute_key = 'severity') AS severity,
        max(attribute_value) FILTER (attribute_key = 'root_cause') AS root_cause,
        max(attribute_value) FILTER (attribute_key = 'service_area') AS service_area,
        max(attribute_value) FILTER (attribute_key = 'accounts_affected') AS accounts,
        max(attribute_value) FILTER (attribute_key = 'loss_amount') AS loss,
        max(attribute_value) FILTER (attribute_key = 'board_notified') AS notified
    FROM src_custom_attributes
    GROUP BY issue_id
)
