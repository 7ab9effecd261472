"""Explicit schemas for the input tables and issue documents. Schema inference is not used."""

_DOCUMENT_USER_TYPE = "struct<Id: string, FriendlyName: string, Email: string>"

CUSTOM_ATTRIBUTES_FIELD = "CustomAttributeData"

# Tables in which every ingestion job records its accepted and quarantined deliveries.
ACCEPTED_TABLE = "accepted_files"
QUARANTINE_TABLE = "quarantined_files"
# Documents loaded with a field omitted because of a type mismatch.
MISTYPED_TABLE = "mistyped_documents"

# Fields of each element in a file's `issues` array, using the issue tracker's field names.
DOCUMENT_FIELD_TYPES = {
    "Id": "string",
    "Title": "string",
    "Type": "string",
    "RaisedAtTimestamp": "string",
    "DateIdentified": "string",
    "DateOccurred": "string",
    "Details": "string",
    "ImpactsCustomer": "boolean",
    "IsExternalIssue": "boolean",
    "issueStatus": "struct<Status: string>",
    "modifiedByUser": _DOCUMENT_USER_TYPE,
    "owners": f"array<struct<user: {_DOCUMENT_USER_TYPE}>>",
    "contributors": f"array<struct<user: {_DOCUMENT_USER_TYPE}>>",
    "departments": "array<struct<type: struct<DepartmentTypeId: string, Name: string>>>",
    "tags": "array<string>",
    "attachments": "array<struct<attachment_id: string, file_name: string, size_bytes: bigint, source: string>>",
    "events": """array<struct<
        event: string, timestamp: string, by: struct<Id: string, FriendlyName: string>, carrier: string>>""",
    CUSTOM_ATTRIBUTES_FIELD: "map<string, string>",
}

_PEOPLE_SCHEMA = "issue_id string, user_id string, user_name string, user_email string"

BRONZE_SCHEMAS = {
    "src_issues": """
        issue_id string, title string, issue_type string, created_at string, date_identified string,
        date_occurred string, details string, impacts_customer boolean, is_external_issue boolean,
        source_status string, modified_by_user_id string, modified_by_name string, modified_by_email string""",
    "src_owners": _PEOPLE_SCHEMA,
    "src_contributors": _PEOPLE_SCHEMA,
    "src_departments": "issue_id string, department_type_id string, department_name string",
    "src_tags": "issue_id string, tag_value string",
    "src_attachments": """
        issue_id string, attachment_id string, file_name string, file_size bigint, file_source string""",
    "src_events": """
        issue_id string, event_name string, event_timestamp string, triggered_by_user_id string,
        triggered_by_name string, carrier string""",
    "src_custom_attributes": "issue_id string, attribute_key string, attribute_value string",
}

_DELIVERY_SCHEMA = "delivery_id bigint, file_path string, landed_at timestamp"
_FEED_USER_TYPE = "struct<id: string, friendly_name: string, email: string>"

TABLE_SCHEMAS = {
    **BRONZE_SCHEMAS,
    "issue_files": f"{_DELIVERY_SCHEMA}, body string",
    ACCEPTED_TABLE: _DELIVERY_SCHEMA,
    QUARANTINE_TABLE: f"{_DELIVERY_SCHEMA}, body string, reason string",
    MISTYPED_TABLE: f"{_DELIVERY_SCHEMA}, position int, body string",
    "issue_feed": f"""
        version_id bigint, issue_id string, updated_at timestamp, visible_at timestamp, title string,
        issue_type string, raised_at_timestamp string, date_identified string, date_occurred string,
        details string, impacts_customer boolean, is_external_issue boolean,
        issue_status struct<status: string>,
        modified_by_user {_FEED_USER_TYPE},
        owners array<struct<user: {_FEED_USER_TYPE}>>,
        contributors array<struct<user: {_FEED_USER_TYPE}>>,
        departments array<struct<type: struct<department_type_id: string, name: string>>>,
        tags array<string>,
        attachments {DOCUMENT_FIELD_TYPES["attachments"]},
        events array<struct<
            event: string, timestamp: string, by: struct<id: string, friendly_name: string>, carrier: string>>,
        custom_attribute_data struct<
            severity: string, root_cause: string, service_area: string, accounts_affected: bigint,
            board_notified: boolean, review_round: bigint>""",
    "pull_runs": "run_id bigint, cutoff_at timestamp, attempt int, run_status string, finished_at timestamp",
}
