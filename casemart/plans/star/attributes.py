"""Custom attributes as key-value rows that support arbitrary keys, and as typed columns for analysts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from casemart.functions.timetext import full_match
from casemart.sources.bronze import read_bronze

ATTRIBUTE_COLUMNS = ("issue_id", "attribute_key", "attribute_value")

# Attributes pivoted into columns by default, mapped to their data types.
PIVOTED_ATTRIBUTES = {
    "severity": "string",
    "root_cause": "string",
    "service_area": "string",
    "accounts_affected": "bigint",
    "loss_amount": "double",
    "board_notified": "boolean",
}

_TYPE_PATTERNS = {
    "bigint": r"\d{1,18}",
    "double": r"-?\d+(?:\.\d+)?",
    "boolean": "true|false",
}


def _cast_if_valid(text: Column, data_type: str) -> Column:
    return (
        text
        if data_type == "string"
        else when(full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))
    )


def build_attribute_fact(attributes: DataFrame) -> DataFrame:
    """Return the attribute rows unchanged; they join to the issue fact on the natural key `issue_id`."""
    return attributes.select(*ATTRIBUTE_COLUMNS)


def pivot_attributes(
    attributes: DataFrame, attribute_types: Mapping[str, str] = PIVOTED_ATTRIBUTES
) -> DataFrame:
    """Pivot to one row per issue and one column per key in `attribute_types` (string, bigint, double or boolean).

    If a key has multiple values, the lexicographic maximum is used; if it is invalid for the type, the result is null.
    """
    pivot_columns = [
        _cast_if_valid(
            F.max(when(col("attribute_key") == key, col("attribute_value"))), data_type
        ).alias(key)
        for key, data_type in attribute_types.items()
    ]
    return attributes.groupBy("issue_id").agg(*pivot_columns)


def fct_issue_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute fact table, where new upstream keys add rows without changing the schema."""
    return build_attribute_fact(read_bronze(spark, data_dir).attributes)


def attribute_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used custom attributes as typed columns, one row per issue."""
    return pivot_attributes(read_bronze(spark, data_dir).attributes)
