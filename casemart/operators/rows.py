"""DataFrame helpers for unions, expensive columns, deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, max_by, row_number, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, that downstream filters will not re-evaluate.

    Predicate pushdown inlines a column's expression into each filter on it, but cannot cross a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def filter_not_null(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where an expensive column is null, evaluating the column only once."""
    return with_column_evaluated_once(df, name, col(name)).filter(col(name).isNotNull())


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_cols`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(df.columns)


def filter_newer_records(
    df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    inherit: Sequence[str] = (),
) -> DataFrame:
    """Return rows that have a new key or are newer than the stored row by `order_cols`.

    Both inputs must be unique by key. The `inherit` columns are copied from the stored row being replaced.
    """
    stored_versions = stored_df.select(
        *key_cols, *inherit, struct(*order_cols).alias("_held")
    )
    is_newer = col("_held").isNull() | (struct(*order_cols) > col("_held"))
    return (
        df.join(stored_versions, list(key_cols), "left")
        .filter(is_newer)
        .select(*df.columns, *inherit)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows of each group, with the row number in `rank_col`.

    For counts up to 1000, Spark applies the group limit in each task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.filter(col(rank_col) <= count)
