"""Normalize API versions and delivered documents to one change schema and ordering, so either can update an issue.

A change record has the document fields plus the `CHANGE_ORDER` columns. For a document,
`updated_at` is the time its file landed and `version_id` is the delivery id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casemart.functions.timetext import parse_timestamp
from casemart.operators.expectations import concat_matching_names
from casemart.operators.unnest import struct_to_string_map
from casemart.sources.schemas import CUSTOM_ATTRIBUTES_FIELD, DOCUMENT_FIELD_TYPES

CHANGE_ORDER = ("updated_at", "from_feed", "version_id", "position")

# Maps document fields to feed columns where the names differ. Nested fields have the same order in both schemas.
_FEED_COLUMNS = {
    "Id": "issue_id",
    "Title": "title",
    "Type": "issue_type",
    "RaisedAtTimestamp": "raised_at_timestamp",
    "DateIdentified": "date_identified",
    "DateOccurred": "date_occurred",
    "Details": "details",
    "ImpactsCustomer": "impacts_customer",
    "IsExternalIssue": "is_external_issue",
    "issueStatus": "issue_status",
    "modifiedByUser": "modified_by_user",
}


def feed_to_changes(feed: DataFrame) -> DataFrame:
    """Convert feed rows to change records."""
    df = feed.withColumn(
        CUSTOM_ATTRIBUTES_FIELD, struct_to_string_map(feed, "custom_attribute_data")
    )
    fields = (
        col(_FEED_COLUMNS.get(name, name)).cast(dtype).alias(name)
        for name, dtype in DOCUMENT_FIELD_TYPES.items()
    )
    return df.withColumns({"from_feed": lit(True), "position": lit(0)}).select(
        *CHANGE_ORDER, *fields
    )


def documents_to_changes(documents: DataFrame) -> DataFrame:
    """Convert delivered documents to change records."""
    renamed = documents.withColumnsRenamed(
        {"landed_at": "updated_at", "delivery_id": "version_id"}
    )
    return renamed.withColumn("from_feed", lit(False)).select(
        *CHANGE_ORDER, *DOCUMENT_FIELD_TYPES
    )


def with_failed_rules(documents: DataFrame) -> DataFrame:
    """Validate documents or changes and add `failed_rules`, an empty string for rows valid to load into the marts."""
    created_at = col("RaisedAtTimestamp")
    rules = {
        "missing_id": col("Id").isNull(),
        "missing_created_at": created_at.isNull(),
        "unreadable_created_at": created_at.isNotNull()
        & parse_timestamp(created_at).isNull(),
        "missing_title": col("Title").isNull(),
    }
    return documents.withColumn("failed_rules", concat_matching_names(rules))
