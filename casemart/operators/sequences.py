"""Lag, lead and running totals per key that stay parallel under data skew.

A plain window sends all rows of a key to one task. This module samples the data to detect skewed
keys and choose boundary rows that split them into slices, each with its own window partition:

    rows of a key    a b c d e f g h        boundaries at c and f
    slices           a b c | (c) d e f | (f) g h

Each slice starts with an overlap row, the last row of the previous slice, so lag needs only one
shuffle. Values that span slices, such as running totals, are propagated through a summary with one
row per slice. Sampling affects only how the work is partitioned: any boundaries give exactly the
same result as the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lag,
    lead,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from casemart.operators.joins import broadcast_if_small, lookup, materialize_and_measure
from casemart.operators.rows import (
    with_column_evaluated_once,
    union_all,
    filter_not_null,
)
from casemart.sources.storage import stage

# Minimum number of rows that justifies a separate slice.
SLICE_ROWS_SETTING = "spark.casemart.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Slice number for keys that are not split. Slices of skewed keys are numbered from 0.
UNSLICED = -1

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class Sequences:
    """The rows of `source`, partitioned by `key` and ordered by `order`. Create instances with `of`.

    `cuts` holds the slice boundaries of any skewed keys, and `kept` is the output row filter.
    """

    source: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceBoundaries | None
    kept: Column

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Sequences:
        """Build sequences from `df`, excluding rows with a null in `key_cols` or `order_cols`.

        Rows with the same key and order values must be exact duplicates, and are deduplicated. `df` is
        scanned more than once, so it should be a projection of stored data.
        """
        return cls(
            df,
            tuple(key_cols),
            tuple(order_cols),
            _find_slice_boundaries(df, key_cols, order_cols),
            lit(True),
        )

    def runs(self, *state_cols: str) -> Sequences:
        """Keep the first row of each run of consecutive rows with equal values in `state_cols`."""
        starts_run = col("is_first")
        for name in state_cols:
            starts_run |= ~col(name).eqNullSafe(col(f"previous_{name}"))
        return replace(self, kept=starts_run)

    def rows(self, *, with_slices: bool = False) -> DataFrame:
        """Return the rows with `is_first`, `is_last` and a `previous_<column>` for each non-key column.

        Spark prunes any added columns that are unused. `with_slices` adds each row's `slice`, so that a
        downstream window partitioned by key and slice needs no shuffle. Because that window sorts
        again in the same task, a table with skewed keys is repartitioned into twice as many partitions.
        """
        if not with_slices:
            return self._arrange(self.source, self.cuts).drop("_slice")
        num_partitions = (
            2 * int(self.source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            if self.cuts
            else None
        )
        return self._arrange(self.source, self.cuts, num_partitions).withColumnRenamed(
            "_slice", "slice"
        )

    def numbered(self, value_col: str, weight: str | None = None) -> DataFrame:
        """Return the rows with `position` and `following`, the next non-null value of `value_col`.

        `position` is the running count of retained rows, or the running sum of their `weight`,
        including the current row.
        """
        increment = col(weight) if weight else lit(1)

        def apply_slice_window(
            df: DataFrame, boundaries: _SliceBoundaries | None
        ) -> DataFrame:
            sliced_df = self._arrange(df, boundaries).select(
                *self.source.columns, "_slice"
            )
            return sliced_df.withColumns(
                _running_window_columns(
                    value_col, increment, _slice_window(self.key, self.order)
                )
            )

        if self.cuts is None:
            return apply_slice_window(self.source, None).drop("_slice")
        key_cols = list(self.key)
        skewed_keys = self.cuts.joinable().select(*self.key)
        unskewed_df = apply_slice_window(
            lookup(self.source, skewed_keys, key_cols, "left_anti"), None
        )
        skewed_df = apply_slice_window(
            lookup(self.source, skewed_keys, key_cols, "left_semi"), self.cuts
        )
        return unskewed_df.unionByName(
            self._carry_across_cuts(stage(skewed_df), value_col, increment)
        ).drop("_slice")

    def _arrange(
        self,
        df: DataFrame,
        boundaries: _SliceBoundaries | None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        non_null_df = filter_not_null(
            df.dropna(subset=[*self.key, *self.order[1:]]), self.order[0]
        )
        if boundaries is None:
            sliced_df = non_null_df.withColumns(
                {"_slice": lit(UNSLICED), "_goes_on": lit(False)}
            )
        else:
            sliced_df = _assign_slices(non_null_df, self.key, boundaries)
        if num_partitions:
            sliced_df = sliced_df.repartition(num_partitions, *self.key, "_slice")
        return _with_previous_row(sliced_df, self.key, self.order).filter(self.kept)

    def _carry_across_cuts(
        self, df: DataFrame, value_col: str, increment: Column
    ) -> DataFrame:
        """Propagate `position` and `following` across slices using per-slice summaries, one per boundary."""
        slice_key = [*self.key, "_slice"]
        sort_key = when(col(value_col).isNotNull(), struct(*self.order))
        summaries = df.groupBy(slice_key).agg(
            min_by(value_col, sort_key).alias("_first"),
            F.sum(increment).alias("_amount"),
        )
        running_cols = _running_window_columns(
            "_first", col("_amount"), Window.partitionBy(*self.key).orderBy("_slice")
        )
        adjustments = summaries.select(
            *slice_key,
            running_cols["following"].alias("_after"),
            (running_cols["position"] - col("_amount")).alias("_before"),
        )
        adjusted_cols = {
            "following": coalesce("following", "_after"),
            "position": col("position") + col("_before"),
        }
        return (
            df.join(broadcast_if_small(adjustments), slice_key)
            .withColumns(adjusted_cols)
            .select(df.columns)
        )


class _SliceBoundaries(NamedTuple):
    """Slice boundaries of the skewed keys.

    `per_key` has one row per skewed key with `_cuts`, a sorted array of evenly spaced boundary rows.
    `most` is the maximum length of that array.
    """

    per_key: DataFrame
    most: int
    are_small: bool

    def joinable(self) -> DataFrame:
        """Return the boundaries, with a broadcast hint if their measured size allows it."""
        return broadcast(self.per_key) if self.are_small else self.per_key


def _slice_window(key_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key_cols, "_slice").orderBy(*order_cols)


def _with_previous_row(
    sliced_df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add lag columns, then drop duplicates and overlap rows."""
    window = _slice_window(key_cols, order_cols)
    value_cols = [
        name
        for name in sliced_df.columns
        if name not in (*key_cols, "_slice", "_goes_on")
    ]
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in value_cols}
    is_slice_start = col(f"previous_{order_cols[0]}").isNull()
    is_overlap = is_slice_start & (col("_slice") > 0)
    is_duplicate = ~is_slice_start & (
        struct(*order_cols) == struct(*(f"previous_{name}" for name in order_cols))
    )
    is_last = lead(order_cols[0]).over(window).isNull() & ~col("_goes_on")
    deduped_df = sliced_df.withColumns(lag_cols).filter(~is_overlap & ~is_duplicate)
    return deduped_df.withColumns(
        {"is_first": is_slice_start, "is_last": is_last}
    ).drop("_goes_on")


def _running_window_columns(
    value_col: str, increment: Column, window: WindowSpec
) -> dict[str, Column]:
    return {
        "following": expr(f"lead(`{value_col}`) IGNORE NULLS").over(window),
        "position": F.sum(increment).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    }


def _find_slice_boundaries(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> _SliceBoundaries | None:
    """Sample `df` to choose boundaries for keys larger than one slice. Return None if there are none.

    The sample size and boundary count scale with the number of shuffle partitions, not the table size:
    there are at most about `_SLICES_PER_PARTITION` boundaries per partition. Their size in bytes is
    measured to decide whether to broadcast them.
    """
    conf = df.sparkSession.conf
    min_slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    row_count = df.count()
    if row_count <= min_slice_rows * _SLICES_PER_PARTITION:
        return None
    max_slices = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(
        1.0, _SAMPLES_PER_SLICE / max(min_slice_rows, row_count // max_slices)
    )
    sample_df = df.sample(fraction, seed=0).dropna(subset=[*key_cols, *order_cols])
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    sorted_samples = sample_df.groupBy(*key_cols).agg(
        sort_array(collect_list(struct(*order_cols, *value_cols))).alias("_sample")
    )

    def is_boundary(row: Column, index: Column) -> Column:
        is_duplicate = row.eqNullSafe(get("_sample", index - _SAMPLES_PER_SLICE))
        return ((index + 1) % _SAMPLES_PER_SLICE == 0) & ~is_duplicate

    skewed_keys = sorted_samples.filter(size("_sample") >= _SAMPLES_PER_SLICE)
    boundaries, can_broadcast = materialize_and_measure(
        skewed_keys.select(*key_cols, F.filter("_sample", is_boundary).alias("_cuts"))
    )
    max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0]
    return (
        _SliceBoundaries(boundaries, max_boundaries, can_broadcast)
        if max_boundaries
        else None
    )


def _assign_slices(
    df: DataFrame, key_cols: Sequence[str], boundaries: _SliceBoundaries
) -> DataFrame:
    """Assign each row a `_slice`, and copy the row that ends a slice (`_goes_on`) into the next slice.

    Boundary rows come from `boundaries` rather than the table. A heavily duplicated row is almost
    certain to be a boundary, so its duplicates are dropped before the shuffle. A key's last boundary
    does not end a slice, which guarantees that every boundary that does is followed by another row.
    """
    has_next_slice = col("_slice") < size("_cuts") - 1
    boundary_rows = boundaries.per_key.select(
        *key_cols, "_cuts", posexplode("_cuts").alias("_slice", "_row")
    )
    row_struct = struct(*boundary_rows.schema["_row"].dataType.names)
    boundary_rows = boundary_rows.select(
        *key_cols, "_row.*", "_slice", has_next_slice.alias("_goes_on")
    )
    overlap_rows = boundary_rows.filter("_goes_on").withColumn(
        "_slice", col("_slice") + 1
    )

    # Binary search for the number of boundaries before each row, using one projection per bit.
    sliced_df = lookup(df, boundaries.joinable(), key_cols)
    sliced_df = sliced_df.withColumns(
        {
            "_slice": when(col("_cuts").isNull(), UNSLICED).otherwise(0),
            "_row": row_struct,
        }
    )
    for bit in reversed(range((boundaries.most - 1).bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        is_after_boundary = (candidate_slice < size("_cuts")) & (
            get("_cuts", candidate_slice - 1) < col("_row")
        )
        sliced_df = sliced_df.withColumn(
            "_slice", when(is_after_boundary, candidate_slice).otherwise(col("_slice"))
        )
    is_boundary = col("_row").eqNullSafe(get("_cuts", col("_slice")))
    non_boundary_rows = with_column_evaluated_once(
        sliced_df, "_slice", col("_slice")
    ).filter(~is_boundary)
    return union_all(
        [
            non_boundary_rows.select(
                *df.columns, "_slice", lit(False).alias("_goes_on")
            ),
            boundary_rows,
            overlap_rows,
        ]
    )
