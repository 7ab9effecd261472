-- uses: issue_documents
SELECT issue_id, entry ->> 'event' AS event_name, entry ->> 'timestamp' AS event_timestamp,
    entry ->> '$.by.Id' AS triggered_by_user_id, entry ->> '$.by.FriendlyName' AS triggered_by_name,
    entry ->> 'carrier' AS carrier
FROM (SELECT issue_id, unnest(json_extract(doc, '$.events[*]')) AS entry FROM issue_documents)
