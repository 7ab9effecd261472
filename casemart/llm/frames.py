"""DataFrame utilities that preserve parallelism under key skew."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from casemart.operators.joins import broadcast_if_small, lookup
from casemart.session import setting
from casemart.sources.storage import scratch, stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope a multi-step operator: delete shuffle files after each step and staging tables on exit."""
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), scratch(spark):
        yield


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of a value's SHA-256 as a compact shuffle key, or null for null input."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null hash key over `doc_id` and `text`. Null text is treated as empty."""
    return digest(
        concat_ws(
            " ", coalesce(col("doc_id").cast("string"), lit("")), concat_ws("", "text")
        )
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * max(map(len, df.columns)) + "key"


def filter_by_keys(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `key` is in the single-column `keys_df`, or exclude them with "left_anti".

    `df` is shuffled only if the measured size of `keys_df` is too large to broadcast.
    """
    join_key = temp_column_name(df)
    return lookup(
        df.withColumn(join_key, key),
        broadcast_if_small(keys_df.toDF(join_key)),
        join_key,
        how,
    ).drop(join_key)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer expression in `value_cols`.

    Rows are range-partitioned by `order_by` and staged. Each partition is summed by one task and offset
    by the totals of the preceding partitions. Ties are ordered arbitrarily and may span many partitions.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    staged_df = stage(
        partitioned_df.drop("_origin").withColumns(
            {**value_cols, "_range": spark_partition_id()}
        )
    )
    totals_df = staged_df.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    totals_by_range = {row["_range"]: row for row in totals_df.collect()}
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_prefix_sum(name: str) -> Column:
        totals = (
            totals_by_range[range_id][name] if range_id in totals_by_range else 0
            for range_id in range(max(totals_by_range, default=0))
        )
        offsets = from_json(
            lit(json.dumps(list(accumulate(totals, initial=0)))), "array<bigint>"
        )
        return offsets[col("_range")] + F.sum(name).over(running_window) - col(name)

    return staged_df.withColumns(
        {name: build_prefix_sum(name) for name in value_cols}
    ).drop("_range")


def pack_into_blocks(
    df: DataFrame, key: str, salt_col: str, cost: Column, limit: int
) -> DataFrame:
    """Bucket the rows of each `key` by a hash of `salt_col` into blocks with a total `cost` of about `limit`.

    Return `key`, `block`, the key's block count as `blocks`, and the remaining columns in the `items` array.
    """
    block_counts_df = df.groupBy(key).agg(
        greatest(ceil(F.sum(cost) / limit), lit(1)).alias("blocks")
    )
    salted_df = lookup(df, block_counts_df, key, "inner").withColumn(
        "block", pmod(xxhash64(salt_col), "blocks")
    )
    item = struct(*(name for name in df.columns if name != key))
    return salted_df.groupBy(key, "block", "blocks").agg(
        collect_list(item).alias("items")
    )


def join_blocks(queries_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Join each query block to every stored block with the same `key`, spreading skewed keys across tasks.

    Both inputs come from `pack_into_blocks`. Return the stored block's columns and the `queries` array.
    """

    def replicate_per_block(
        df: DataFrame, other_df: DataFrame, block_col: str
    ) -> DataFrame:
        block_counts_df = other_df.select(
            key, col("blocks").alias(block_col)
        ).distinct()
        with_counts_df = lookup(df, block_counts_df, key, "inner")
        return with_counts_df.withColumn(
            block_col, explode(sequence(lit(0).cast("long"), col(block_col) - 1))
        )

    query_blocks_df = queries_df.select(
        key, col("block").alias("query_block"), col("items").alias("queries")
    )
    return replicate_per_block(query_blocks_df, stored_df, "block").join(
        replicate_per_block(stored_df, queries_df, "query_block"),
        [key, "block", "query_block"],
    )
