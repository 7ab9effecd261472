"""Data-quality expectations that report and quarantine invalid rows without failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from casemart.functions.jsontext import is_blank
from casemart.functions.kpis import sum_or_zero
from casemart.operators.joins import broadcast_if_small, lookup
from casemart.operators.rows import union_all
from casemart.sources.storage import materialize


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return broadcast_if_small(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )


def _count_duplicates(df: DataFrame, duplicate_keys: DataFrame, key: str) -> DataFrame:
    return (
        lookup(df, duplicate_keys, key, "left_semi")
        .groupBy(df.columns)
        .agg(count("*").alias("copies"))
    )


def _with_conflict_flags(distinct_rows: DataFrame, key: str) -> DataFrame:
    distinct_rows = materialize(distinct_rows)
    conflict_flags = distinct_rows.groupBy(key).agg(
        (count("*") > 1).alias("is_contested")
    )
    return lookup(distinct_rows, conflict_flags, key, "inner")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate keys with their `row_count`, `distinct_rows` and `differing_columns`.

    Duplicates are detected from the key column alone; only those rows are compared in full.
    """
    mismatch_conditions = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name != key
    }
    return (
        _count_duplicates(df, _find_duplicate_keys(df, key), key)
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            concat_matching_names(mismatch_conditions).alias("differing_columns"),
        )
    )


def deduplicate_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicates, adding the occurrence count `copies` and the conflict flag `is_contested`.

    `is_contested` is true if a key has multiple distinct rows. Rows with a unique key, nearly all in
    a healthy table, skip the full-row aggregation. Rows with a null key are not deduplicated.
    """
    duplicate_keys = _find_duplicate_keys(df, key)
    unique_rows = lookup(df, duplicate_keys, key, "left_anti")
    return (
        unique_rows.withColumns(
            {"copies": lit(1).cast("bigint"), "is_contested": lit(False)}
        )
        .unionByName(
            _with_conflict_flags(_count_duplicates(df, duplicate_keys, key), key)
        )
        .select(*df.columns, "copies", "is_contested")
    )


def check_foreign_keys(
    parent: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Check the referential integrity of child tables against a parent; each DataFrame is a single id column.

    Returns one row per `child_table`, even an empty one, with `rows_checked` (non-null ids),
    `rows_failing`, `ids_missing` and `passed`. All tables share one pre-aggregated shuffle.
    """
    tagged_ids = union_all(
        ids.toDF("id").withColumn("table_no", lit(index))
        for index, ids in enumerate([parent, *children.values()])
    )
    id_counts = (
        tagged_ids.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            *(
                count_if(col("table_no") == index).alias(f"in_{index}")
                for index in range(len(children) + 1)
            )
        )
    )
    is_orphan = col("in_0") == 0
    results = [
        struct(
            lit(name).alias("child_table"),
            sum_or_zero(f"in_{index}").alias("rows_checked"),
            sum_or_zero(when(is_orphan, col(f"in_{index}"))).alias("rows_failing"),
            count_if(is_orphan & (col(f"in_{index}") > 0)).alias("ids_missing"),
        )
        for index, name in enumerate(children, start=1)
    ]
    report = id_counts.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("passed", col("rows_failing") == 0)


def profile_columns(
    df: DataFrame, *, blanks: bool = False, characters: bool = False
) -> DataFrame:
    """Return one row per `column_name` with `row_count` and `null_count`, computed in a single pass.

    `blanks` adds `blank_count` (whitespace-only strings; 0 for other types). `characters` adds
    `char_count` (total string length; null for other types).
    """
    profiles = []
    for field in df.schema:
        column = col(field.name)
        is_string = isinstance(field.dataType, StringType)
        metrics = {
            "column_name": lit(field.name),
            "row_count": count("*"),
            "null_count": count_if(column.isNull()),
        }
        if blanks:
            metrics["blank_count"] = (
                count_if(is_blank(column)) if is_string else lit(0).cast("bigint")
            )
        if characters:
            metrics["char_count"] = (
                sum_or_zero(length(column)) if is_string else lit(None).cast("bigint")
            )
        profiles.append(
            struct(*(metric.alias(name) for name, metric in metrics.items()))
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
