"""Partition documents into contiguous shards, minimising the size of the largest shard.

A group of documents is never split across shards. Groups occupy consecutive byte ranges, and a
binary search finds the smallest capacity at which a greedy pass fits them into the given number of
shards. The search runs on a bounded list of cells that summarise those ranges. Spark refines the
cells containing a cut until every cut falls on a group boundary.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from casemart.llm.frames import digest, with_prefix_sums, temp_column_name, workspace
from casemart.operators.joins import lookup
from casemart.sources.storage import stage

# Total grid lines per refinement pass. Affects the number of passes, not the resulting cuts.
GRID_LINES = 16_384


class Cell(NamedTuple):
    """Summary of consecutive groups: their byte range, group count and the rank of their first document."""

    start: int
    end: int
    groups: int
    first_rank: int


def _find_greedy_cuts(
    cells: Sequence[Cell], capacity: int, num_shards: int
) -> list[Cell] | None:
    """Return the cells where shards 1, 2, ... start, or None if more than `num_shards` shards are needed.

    Multi-group cells are treated as splittable at any offset, so the result is optimistic unless every
    returned cell is a single group. A group larger than the capacity gets its own shard.
    """
    offset, cuts = 0, []
    for _ in range(num_shards):
        current = cells[bisect_right(cells, offset, key=lambda cell: cell.start) - 1]
        max_end = max(offset + capacity, current.end if current.groups == 1 else 0)
        if max_end >= cells[-1].end:
            return cuts
        cuts.append(
            cells[bisect_right(cells, max_end, key=lambda cell: cell.start) - 1]
        )
        offset = cuts[-1].start if cuts[-1].groups == 1 else max_end
    return None


def _lookup_interval_value(
    position: Column, starts: Sequence[int], values: Sequence[int]
) -> Column:
    """Build a binary search expression for the value of the last interval starting at or before `position`."""
    if len(starts) == 1:
        return lit(values[0]).cast("long")
    mid = len(starts) // 2
    lower = _lookup_interval_value(position, starts[:mid], values[:mid])
    return when(position < starts[mid], lower).otherwise(
        _lookup_interval_value(position, starts[mid:], values[mid:])
    )


def _refine_cells(
    groups: DataFrame, coarse: Sequence[Cell], grid_lines: int
) -> list[Cell]:
    """Split cells along a grid. A group that crosses a grid line becomes its own cell."""
    starts = [cell.start for cell in coarse]
    lines_per_cell = max(grid_lines // len(coarse), 2)
    widths = [max((cell.end - cell.start) // lines_per_cell, 1) for cell in coarse]
    start = col("start")
    origin = _lookup_interval_value(start, starts, starts)
    width = _lookup_interval_value(start, starts, widths)
    in_cell = (start >= origin) & (
        start < _lookup_interval_value(start, starts, [cell.end for cell in coarse])
    )
    cell_groups = groups.filter(in_cell).withColumns({"origin": origin, "width": width})
    buckets = cell_groups.groupBy(
        "origin", expr("(start - origin) div width"), expr("(end - origin) div width")
    )
    summary = struct(F.min("start"), F.max("end"), count("*"), F.min("rank"))
    return [
        Cell(*row.cell)
        for row in buckets.agg(summary.alias("cell")).select("cell").collect()
    ]


def _find_minimax_cuts(
    groups: DataFrame, num_shards: int, grid_lines: int
) -> list[Cell]:
    """Return the first group of shards 1, 2, ... in a partitioning that minimises the largest shard."""
    total_bytes, num_groups = groups.agg(F.max("end"), count("*")).first()
    cells = [Cell(0, total_bytes or 0, num_groups, 0)]
    while True:
        capacity = bisect_left(
            range(cells[-1].end),
            True,
            key=lambda c: _find_greedy_cuts(cells, c, num_shards) is not None,
        )
        cuts = _find_greedy_cuts(cells, capacity, num_shards)
        coarse = {cell for cell in cuts if cell.groups > 1}
        if not coarse:
            return cuts
        cells = sorted(
            [
                *(cell for cell in cells if cell not in coarse),
                *_refine_cells(groups, sorted(coarse), grid_lines),
            ]
        )


def text_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    carry: Sequence[Column] = (),
    grid_lines: int = GRID_LINES,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `shard` and consecutive `slot`, followed by the `carry` columns.

    Rows with the same `group_key` (default: the text) share a shard; nulls form one group, separate
    from empty strings. Groups are ordered by their smallest `doc_id` and rows within them by `doc_id`,
    nulls first. Duplicate rows each get a slot. No other contiguous partitioning has a smaller largest
    shard. An oversized group gets its own shard and the rest are balanced without it; with few groups,
    trailing shards stay empty. Empty input returns no rows. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    group_hash = coalesce(
        digest((col("text") if group_key is None else group_key).cast("string")),
        lit(b""),
    )
    passthrough = struct("doc_id", *carry).alias("carried")
    with workspace(docs.sparkSession):
        rows = stage(
            docs.select(
                "doc_id",
                text_size().alias("size"),
                group_hash.alias("group"),
                passthrough,
            )
        )
        group_stats = rows.groupBy("group").agg(
            F.min("doc_id").alias("leader"),
            F.sum("size").alias("bytes"),
            count("*").alias("members"),
        )
        offsets = with_prefix_sums(
            group_stats,
            ["leader", "group"],
            {"start": col("bytes"), "rank": col("members")},
        )
        groups = stage(
            offsets.select(
                "group", "start", (col("start") + col("bytes")).alias("end"), "rank"
            )
        )
        first_ranks = [
            0,
            *(
                cell.first_rank
                for cell in _find_minimax_cuts(groups, num_shards, grid_lines)
            ),
        ]

        rows_with_offsets = lookup(rows, groups.select("group", "start"), "group").drop(
            "group"
        )
        rank = col("rank")
        assigned = with_prefix_sums(
            rows_with_offsets, ["start", "doc_id"], {"rank": lit(1)}
        ).select(
            "doc_id",
            "size",
            _lookup_interval_value(rank, first_ranks, range(len(first_ranks)))
            .cast("int")
            .alias("shard"),
            (rank - _lookup_interval_value(rank, first_ranks, first_ranks)).alias(
                "slot"
            ),
            *(
                col("carried")[name].alias(name)
                for name in rows.schema["carried"].dataType.names[1:]
            ),
        )
        return stage(assigned, keep=True)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents as Parquet to new `path/shard=N` partitions, with file names and rows in `slot` order.

    Existing `shard` and `slot` columns are replaced. Each shard is written by multiple tasks.
    """
    docs = docs.drop("shard", "slot")
    row_col = temp_column_name(docs)
    assigned = assign_shards(docs, num_shards, carry=[struct("*").alias(row_col)])
    assigned.select(f"{row_col}.*", "shard", "slot").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
