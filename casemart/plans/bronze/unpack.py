"""Map nested issue documents to the eight bronze tables.

Bronze data is raw: timestamps remain strings, duplicates are kept, and missing fields are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from casemart.operators.unnest import (
    ELEMENT,
    ChildSpec,
    project_paths,
    unpivot_attributes,
    unnest_children,
)
from casemart.plans.bronze.documents import read_documents
from casemart.sources.landing import read_deliveries
from casemart.sources.schemas import CUSTOM_ATTRIBUTES_FIELD

# Map each bronze column to its source path in a document or child array element.
ISSUE_FIELDS = {
    "issue_id": "Id",
    "title": "Title",
    "issue_type": "Type",
    "created_at": "RaisedAtTimestamp",
    "date_identified": "DateIdentified",
    "date_occurred": "DateOccurred",
    "details": "Details",
    "impacts_customer": "ImpactsCustomer",
    "is_external_issue": "IsExternalIssue",
    "source_status": "issueStatus.Status",
    "modified_by_user_id": "modifiedByUser.Id",
    "modified_by_name": "modifiedByUser.FriendlyName",
    "modified_by_email": "modifiedByUser.Email",
}
PERSON_FIELDS = {
    "user_id": "user.Id",
    "user_name": "user.FriendlyName",
    "user_email": "user.Email",
}
CHILD_TABLES = {
    "src_owners": ChildSpec("owners", PERSON_FIELDS),
    "src_contributors": ChildSpec("contributors", PERSON_FIELDS),
    "src_departments": ChildSpec(
        "departments",
        {"department_type_id": "type.DepartmentTypeId", "department_name": "type.Name"},
    ),
    "src_tags": ChildSpec("tags", {"tag_value": ELEMENT}),
    "src_attachments": ChildSpec(
        "attachments",
        {
            "attachment_id": "attachment_id",
            "file_name": "file_name",
            "file_size": "size_bytes",
            "file_source": "source",
        },
    ),
    "src_events": ChildSpec(
        "events",
        {
            "event_name": "event",
            "event_timestamp": "timestamp",
            "triggered_by_user_id": "by.Id",
            "triggered_by_name": "by.FriendlyName",
            "carrier": "carrier",
        },
    ),
}

# Map each role on an issue to the array that lists the people in that role.
ROLE_ARRAYS = {"Owner": "owners", "Contributor": "contributors"}


def get_required_fields(table: str) -> list[str]:
    """Return the top-level document fields needed to build a bronze table."""
    if table == "src_issues":
        return list(
            dict.fromkeys(path.partition(".")[0] for path in ISSUE_FIELDS.values())
        )
    return [
        "Id",
        CHILD_TABLES[table].array if table in CHILD_TABLES else CUSTOM_ATTRIBUTES_FIELD,
    ]


def bronze_table(
    documents: DataFrame, table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten documents into the given bronze table, with the `keep` columns first."""
    if table == "src_issues":
        return project_paths(documents, ISSUE_FIELDS, keep)
    parents = documents.withColumnRenamed("Id", "issue_id")
    keep = [*keep, "issue_id"]
    if table == "src_custom_attributes":
        return unpivot_attributes(parents, keep, CUSTOM_ATTRIBUTES_FIELD)
    return unnest_children(parents, keep, CHILD_TABLES[table])


def _unpack_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return bronze_table(
        read_documents(read_deliveries(spark, data_dir), get_required_fields(table)),
        table,
    )


def unpack_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat row per delivered document, with its top-level fields, status and last editor."""
    return _unpack_table(spark, data_dir, "src_issues")


def unpack_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed owner and contributor, labeled by `role_type`, from a single parse."""
    documents = read_documents(
        read_deliveries(spark, data_dir), ["Id", *ROLE_ARRAYS.values()]
    )
    role_structs = [
        struct(lit(role).alias("role_type"), col(array_col).alias("people"))
        for role, array_col in ROLE_ARRAYS.items()
    ]
    people_by_role = documents.select(
        col("Id").alias("issue_id"), inline(array(*role_structs))
    )
    return unnest_children(
        people_by_role, ["issue_id", "role_type"], ChildSpec("people", PERSON_FIELDS)
    )


def unpack_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per department listed in a delivered document."""
    return _unpack_table(spark, data_dir, "src_departments")


def unpack_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag in a delivered document, without normalization."""
    return _unpack_table(spark, data_dir, "src_tags")


def unpack_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attachment in a delivered document."""
    return _unpack_table(spark, data_dir, "src_attachments")


def unpack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event in a delivered document, with its actor and carrier."""
    return _unpack_table(spark, data_dir, "src_events")


def unpack_custom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one key-value row per non-null custom attribute, so that a new key never breaks a load.

    Values are strings: numbers keep their source formatting, and arrays and objects become compact JSON.
    """
    return _unpack_table(spark, data_dir, "src_custom_attributes")
