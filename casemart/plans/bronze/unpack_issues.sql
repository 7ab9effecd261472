-- uses: issue_documents
SELECT issue_id, doc ->> 'Title' AS title, doc ->> 'Type' AS issue_type, doc ->> 'RaisedAtTimestamp' AS created_at,
    doc ->> 'DateIdentified' AS date_identified, doc ->> 'DateOccurred' AS date_occurred, doc ->> 'Details' AS details,
    (doc ->> 'ImpactsCustomer')::BOOLEAN AS impacts_customer, (doc ->> 'IsExternalIssue')::BOOLEAN AS is_external_issue,
    doc ->> '$.issueStatus.Status' AS source_status, doc ->> '$.modifiedByUser.Id' AS modified_by_user_id,
    doc ->> '$.modifiedByUser.FriendlyName' AS modified_by_name, doc ->> '$.modifiedByUser.Email' AS modified_by_email
FROM issue_documents
