"""The bronze layer: eight flat tables, either fully refreshed or updated incrementally per source file."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import DELIVERY_KEY
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.storage import exists
from casemart.sources.tables import empty_table, read_table, table_path

log = logging.getLogger(__name__)

# In an incremental layer, a row's source file identifies its batch.
BATCH_KEY = ("file_path",)


def _table_property(name: str) -> property:
    return property(lambda bronze: bronze.table(name), doc=f"The table {name}.")


class Bronze:
    """The eight bronze tables, each loaded lazily on first access."""

    issues = _table_property("src_issues")
    owners = _table_property("src_owners")
    contributors = _table_property("src_contributors")
    departments = _table_property("src_departments")
    tags = _table_property("src_tags")
    attachments = _table_property("src_attachments")
    events = _table_property("src_events")
    attributes = _table_property("src_custom_attributes")

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a bronze table by name."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]


def get_incremental_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return an incremental bronze table, whose rows include their source file path and delivery ID."""
    schema = f"file_path string, delivery_id bigint, {BRONZE_SCHEMAS[name]}"
    return KeyedTable(spark, f"{folder}/{name}", BATCH_KEY, schema)


def _is_incremental(spark: SparkSession, folder: str, name: str) -> bool:
    return (
        not exists(spark, table_path(folder, name))
        and get_incremental_table(spark, folder, name).version > 0
    )


def read_bronze(spark: SparkSession, folder: str) -> Bronze:
    """Read a full-refresh or incremental bronze layer from `folder`. Accessing a missing table raises an error."""

    def open_table(name: str) -> DataFrame:
        if _is_incremental(spark, folder, name):
            return get_incremental_table(spark, folder, name).read().drop(*DELIVERY_KEY)
        return read_table(spark, folder, name)

    return Bronze(open_table)


def read_bronze_permissive(spark: SparkSession, folder: str) -> Bronze:
    """Like `read_bronze`, but log a warning for each missing child table and treat it as empty.

    The issue table is still required; raises `FileNotFoundError` if it is missing.
    """
    missing = [
        name
        for name in BRONZE_SCHEMAS
        if not exists(spark, table_path(folder, name))
        and not _is_incremental(spark, folder, name)
    ]
    for name in missing:
        log.warning("Bronze table %s is missing from %s.", name, folder)
    if "src_issues" in missing:
        raise FileNotFoundError(table_path(folder, "src_issues"))
    bronze = read_bronze(spark, folder)
    return Bronze(
        lambda name: (
            empty_table(spark, BRONZE_SCHEMAS[name])
            if name in missing
            else bronze.table(name)
        )
    )
