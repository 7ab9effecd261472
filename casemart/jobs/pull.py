"""Scheduled incremental pull: fetch changes since the watermark, land and upsert them, then advance it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from casemart.operators.joins import broadcast_if_small, lookup
from casemart.operators.rows import get_latest_records, filter_newer_records
from casemart.plans.feed.history import SUCCEEDED, find_missed_versions
from casemart.plans.feed.versions import VERSION_ORDER
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.schemas import TABLE_SCHEMAS
from casemart.sources.storage import exists, scratch, stage, new_work_folder
from casemart.sources.tables import (
    write_and_count,
    read_table,
    read_table_as_stored,
    table_path,
)

_ISSUE_MERGE_KEY = ["issue_id"]
_RAW_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _micros_to_timestamp(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("bigint"))


class PulledIssueStore:
    """Storage for the incremental pull: raw versions, the current issues and the run control table."""

    def __init__(self, spark: SparkSession, feed_dir: str, output_dir: str):
        self.spark = spark
        self.feed_dir = feed_dir
        self.raw_dir = f"{output_dir}/raw"
        self.feed = read_table_as_stored(spark, feed_dir, "issue_feed")
        self.issues = KeyedTable(
            spark, f"{output_dir}/issues", _ISSUE_MERGE_KEY, self.feed.schema
        )
        self.control = KeyedTable(
            spark, f"{output_dir}/pull_runs", ["run_id"], TABLE_SCHEMAS["pull_runs"]
        )

    def runs(self) -> DataFrame:
        """Return this job's runs, plus earlier runs from the feed folder's `pull_runs` table if it exists."""
        if exists(self.spark, table_path(self.feed_dir, "pull_runs")):
            return self.control.read().unionByName(
                read_table(self.spark, self.feed_dir, "pull_runs")
            )
        return self.control.read()

    def pull(self) -> DataFrame:
        """Ingest the versions updated after the watermark. Return every issue with its `merge_action`.

        The watermark advances only after all other writes succeed, so an interrupted run is safe to retry.
        The first run initializes the issue table from the versions up to the watermark.
        """
        last_successful_cutoff = F.max(
            when(col("run_status") == SUCCEEDED, col("cutoff_at"))
        )
        watermark, last_run_id = (
            self.runs()
            .agg(unix_micros(last_successful_cutoff), F.max("run_id"))
            .first()
        )
        is_after_watermark = (
            lit(True)
            if watermark is None
            else col("updated_at") > _micros_to_timestamp(watermark)
        )
        if self.issues.version == 0:
            self.issues.upsert(
                get_latest_records(
                    self.feed.filter(~is_after_watermark),
                    _ISSUE_MERGE_KEY,
                    VERSION_ORDER,
                )
            )

        pulled = self.feed.filter(is_after_watermark)
        before = self.issues.read()
        new_watermark = pulled.agg(unix_micros(F.max("updated_at"))).first()[0]
        if new_watermark is not None:
            self._land(pulled, "first" if watermark is None else f"after-{watermark}")
            self.issues.upsert(
                get_latest_records(pulled, _ISSUE_MERGE_KEY, VERSION_ORDER)
            )
            self._record_success((last_run_id or 0) + 1, new_watermark)
            watermark = new_watermark
        return _build_merge_report(before, pulled, self.issues.read()).withColumn(
            "new_mark", _micros_to_timestamp(watermark)
        )

    def start_as_pulled(self) -> None:
        """Initialize the issue table to its state after the recorded runs, excluding the versions they missed."""
        watermark = (
            self.runs()
            .filter(col("run_status") == SUCCEEDED)
            .agg(F.max("cutoff_at"))
            .scalar()
        )
        pulled = lookup(
            self.feed.filter(col("updated_at") <= watermark),
            self.missed,
            "version_id",
            "left_anti",
        )
        self.issues.upsert(get_latest_records(pulled, _ISSUE_MERGE_KEY, VERSION_ORDER))

    @cached_property
    def missed(self) -> DataFrame:
        """The `version_id` and `issue_id` of late-arriving versions that their pull missed."""
        return broadcast_if_small(
            find_missed_versions(self.feed, self.runs()).select(
                "version_id", "issue_id"
            )
        )

    def backfill(self) -> dict[str, int]:
        """Land the missed versions and upsert those newer than the stored ones, without advancing the watermark."""
        if self.issues.version == 0:
            raise FileNotFoundError(
                f"Nothing has been pulled into {self.issues.folder} yet."
            )
        with scratch(self.spark):
            missed = stage(
                lookup(
                    self.feed, self.missed, "version_id", "left_semi"
                ).dropDuplicates(["version_id"])
            )
            landed_count = self._land(missed, "backfill")
            incoming = get_latest_records(missed, _ISSUE_MERGE_KEY, VERSION_ORDER)
            changes = filter_newer_records(
                incoming, self.issues.read_keys(missed), _ISSUE_MERGE_KEY, VERSION_ORDER
            )
            return {
                "versions_landed": landed_count,
                "issues_changed": self.issues.upsert(changes),
            }

    def _land(self, versions: DataFrame, batch: str) -> int:
        """Append the raw versions to the batch partition, skipping any that a previous attempt already wrote."""
        partition_dir = f"{self.raw_dir}/batch={batch}"
        if exists(self.spark, partition_dir):
            landed_ids = self.spark.read.json(
                partition_dir, "version_id bigint"
            ).distinct()
            versions = lookup(versions, landed_ids, "version_id", "left_anti")
        return write_and_count(
            versions,
            lambda df: df.write.options(**_RAW_JSON_OPTIONS).json(
                partition_dir, "append"
            ),
        )

    def _record_success(self, run_id: int, cutoff_micros: int) -> None:
        run_columns = {
            "run_id": lit(run_id).cast("bigint"),
            "cutoff_at": _micros_to_timestamp(cutoff_micros),
            "attempt": lit(1),
            "run_status": lit(SUCCEEDED),
            "finished_at": current_timestamp(),
        }
        self.control.upsert(
            self.spark.range(1, numPartitions=1).withColumns(run_columns)
        )


def _select_issue_states(issues: DataFrame) -> DataFrame:
    status = col("issue_status.status").alias("source_status")
    return issues.select("issue_id", "version_id", "updated_at", "title", status)


def _build_merge_report(
    before: DataFrame, pulled: DataFrame, after: DataFrame
) -> DataFrame:
    counts = pulled.groupBy("issue_id").agg(
        count_distinct("version_id").alias("versions_pulled")
    )
    existing = before.select("issue_id", lit("updated").alias("merge_action"))
    changes = counts.join(existing, "issue_id", "left").fillna(
        {"merge_action": "inserted"}
    )
    return (
        _select_issue_states(after)
        .join(changes, "issue_id", "left")
        .fillna({"versions_pulled": 0, "merge_action": "untouched"})
    )


def run_pull(spark: SparkSession, feed_dir: str, output_dir: str) -> DataFrame:
    """Pull the versions updated since the last successful run into the raw folder and the issue table."""
    return PulledIssueStore(spark, feed_dir, output_dir).pull()


def run_backfill(spark: SparkSession, feed_dir: str, output_dir: str) -> dict[str, int]:
    """Backfill the late-arriving versions that earlier pulls missed."""
    return PulledIssueStore(spark, feed_dir, output_dir).backfill()


def watermark_pull_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one pull from the control table's watermark and return every issue with its `merge_action`."""
    return run_pull(spark, data_dir, new_work_folder(spark, "pull"))


def watermark_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the issue table produced by the recorded pulls and return every issue with its `merge_action`."""
    store = PulledIssueStore(spark, data_dir, new_work_folder(spark, "backfill"))
    store.start_as_pulled()
    before = store.issues.read().select(
        "issue_id", col("version_id").alias("previous_version_id")
    )
    store.backfill()
    counts = store.missed.groupBy("issue_id").agg(
        count("*").alias("versions_backfilled")
    )
    previous_version = col("previous_version_id")
    action = when(previous_version.isNull(), "inserted").when(
        previous_version != col("version_id"), "updated"
    )
    joined = (
        _select_issue_states(store.issues.read())
        .join(before, "issue_id", "left")
        .join(counts, "issue_id", "left")
    )
    return joined.fillna({"versions_backfilled": 0}).withColumn(
        "merge_action", action.otherwise("untouched")
    )
