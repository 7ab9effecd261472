"""Skew-tolerant joins and broadcast hints based on measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, greatest, octet_length

from casemart.sources.storage import materialize

# Maximum size in bytes for which the library adds a broadcast hint.
BROADCAST_BYTES_SETTING = "spark.casemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 32


def _without_known_partitioning(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    # greatest(k, k) equals k, but hides the existing partitioning on k from the planner.
    return df.withColumns({name: greatest(name, name) for name in join_keys})


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table only if it considers it small. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if the join reads two plain shuffles and nothing downstream relies
    on its partitioning. An aggregation on the join key, before or after the join, silently disables skew
    handling; this function keeps it enabled, at the cost of reshuffling the aggregated side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return _without_known_partitioning(
        df.join(_without_known_partitioning(table, join_keys), join_keys, how),
        join_keys,
    )


def _total_bytes(df: DataFrame) -> Column:
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return F.sum(octet_length(row_text) + _BYTES_PER_ROW).alias("bytes")


def _fits_broadcast(df: DataFrame, total_bytes: int | None) -> bool:
    return (total_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def materialize_and_measure(df: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint `df`, measuring its size in the same pass. Return the checkpoint and whether it can be broadcast."""
    observation = Observation()
    checkpointed = materialize(df.observe(observation, _total_bytes(df)))
    return checkpointed, _fits_broadcast(df, observation.get["bytes"])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame used to filter a much larger table, and broadcast it if it is small enough.

    AQE would also switch to a broadcast join, but only after it has started to shuffle the large table.
    """
    checkpointed, can_broadcast = materialize_and_measure(df)
    return broadcast(checkpointed) if can_broadcast else checkpointed


def broadcast_stored_if_small(df: DataFrame) -> DataFrame:
    """Like `broadcast_if_small` but without the checkpoint, for DataFrames that are cheap to read twice."""
    return (
        broadcast(df)
        if _fits_broadcast(df, df.agg(_total_bytes(df)).first()[0])
        else df
    )
