"""Helpers for running streaming queries and writing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from casemart.sources.keyed_table import KeyedTable
from casemart.sources.storage import exists, scratch
from casemart.sources.tables import empty_table

BatchHandler = Callable[[DataFrame, int], None]

# Late events must never be dropped, so state never expires. RocksDB keeps it on disk rather than on
# the heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def for_each_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    state_dir: str,
    every: str | None,
    after_batch: Callable[[], None] | None = None,
) -> None:
    """Run a streaming query that passes each micro-batch to `handler`, which must be idempotent.

    Without `every`, process all available data and return. If `every` is a trigger interval such as
    '1 minute', keep running and call `after_batch` after each batch. Tables staged during a batch are
    deleted when it ends.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession):
            handler(batch_df, batch_id)
        if every and after_batch:
            after_batch()

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", state_dir)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def make_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a batch handler that upserts the results of a streaming aggregation into `table`.

    Each batch writes full totals for the updated keys rather than increments, so replays are idempotent.
    """

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(updates_df)

    return upsert_batch


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        stream_df.columns
    )
    flagged_df = grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")


def append_batch(
    batch_df: DataFrame, folder: str, batch_id: int, *partition_by: str
) -> None:
    """Append a batch to a Parquet folder as its own partition, which is overwritten on replay."""
    batch_df.write.partitionBy(*partition_by).parquet(
        f"{folder}/batch={batch_id}", "overwrite"
    )


def read_appended(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all rows written by `append_batch`."""
    if not exists(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")
