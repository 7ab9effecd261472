"""Flattened views of the feed's nested issue versions. API pages overlap, so versions can be duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_except, coalesce, col, lit

from casemart.operators.rows import get_latest_records
from casemart.operators.unnest import ELEMENT, flatten_children, unpivot_attributes
from casemart.sources.tables import read_table_as_stored

# `version_id` is not necessarily chronological, so it is only a tiebreaker.
VERSION_ORDER = ("updated_at", "version_id")

# Maps each bronze issue column required by the fact table to its field path in a version.
VERSION_FIELDS = {
    "issue_id": "issue_id",
    "title": "title",
    "issue_type": "issue_type",
    "created_at": "raised_at_timestamp",
    "date_identified": "date_identified",
    "date_occurred": "date_occurred",
    "impacts_customer": "impacts_customer",
    "is_external_issue": "is_external_issue",
    "source_status": "issue_status.status",
    "modified_by_user_id": "modified_by_user.id",
}

# Maps each child array the API can return to the path of the value that identifies an element.
CHILD_VALUES = {
    "owners": "user.id",
    "contributors": "user.id",
    "departments": "type.name",
    "tags": ELEMENT,
    "attachments": "file_name",
    "events": "event",
    "comments": "text",
}


def distinct_user_ids(array_col: str) -> Column:
    """Return the distinct non-null user ids in `owners` or `contributors`; empty if the array is null."""
    ids = coalesce(col(f"{array_col}.user.id"), array())
    return array_except(ids, array(lit(None).cast("string")))


def get_latest_versions(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each issue's latest version, pruned to `issue_id`, `VERSION_ORDER` and `columns` before the shuffle."""
    projected = feed.select("issue_id", *VERSION_ORDER, *columns)
    return get_latest_records(projected, ["issue_id"], VERSION_ORDER)


def feed_flatten_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each version's child arrays into numbered value rows.

    A version with no elements keeps a placeholder row numbered 0. Arrays missing from the feed
    schema are reported and skipped.
    """
    feed = read_table_as_stored(spark, data_dir, "issue_feed")
    return flatten_children(
        feed, ["version_id", "issue_id"], CHILD_VALUES, distinct=True
    )


def feed_attributes_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each version's typed attribute struct into key-value rows, regardless of its schema."""
    feed = read_table_as_stored(spark, data_dir, "issue_feed")
    versions = feed.select("version_id", "issue_id", "custom_attribute_data").distinct()
    return unpivot_attributes(
        versions, ["version_id", "issue_id"], "custom_attribute_data"
    )
