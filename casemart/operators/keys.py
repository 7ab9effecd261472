"""Dense surrogate keys without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from casemart.sources.storage import materialize

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_BITS = 33


def dense_key(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Prepend a column that numbers the rows 1..n in the given order; ties are broken arbitrarily.

    The rows are range-partitioned, sorted and checkpointed, so that every reader and every retried task
    sees the same keys. Each partition then offsets its row indices by the sizes of the preceding partitions.
    """
    # Using the input partition id as the last sort key spreads a large group of ties over many partitions.
    sorted_rows = (
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order, "_origin")
        .drop("_origin")
    )
    indexed_rows = materialize(
        sorted_rows.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    rows_per_partition = dict(indexed_rows.groupBy(partition_id).count().collect())
    partition_sizes = (
        rows_per_partition.get(index, 0)
        for index in range(max(rows_per_partition, default=0))
    )
    # One offset per partition. Passing them as JSON takes one JVM call, whereas `lit` would need one per element.
    offsets = from_json(
        lit(json.dumps(list(accumulate(partition_sizes, initial=1)))), "array<bigint>"
    )
    key = offsets[partition_id] + col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_rows.select(key.alias(name), *rows.columns)


def assign_surrogate_keys(
    rows: DataFrame, order: Sequence[str], name: str, max_key: int
) -> DataFrame:
    """Assign surrogate keys where the column `name` is null, preserving existing keys.

    New keys start at `max_key + 1` and follow the given order. Only the rows without a key are sorted.
    """
    rows = materialize(rows)
    is_new = col(name).isNull()
    new_rows = dense_key(rows.filter(is_new).drop(name), order, name)
    return rows.filter(~is_new).unionByName(
        new_rows.withColumn(name, col(name) + max_key)
    )
