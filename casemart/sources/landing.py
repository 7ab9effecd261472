"""Read JSON files from a landing folder as deliveries.

A delivery is a single arrival of a file. It has the same schema as the `issue_files` table:
`delivery_id`, `file_path`, `landed_at` and the raw `body`. Every `.json` file (case-insensitive) is a
delivery, even if empty. Other file types and hidden files (leading `_` or `.`) trigger an alert.

A file stream only detects new paths. To redeliver a file, place it under a top-level folder named
`delivery=<anything>`; that prefix is stripped from its `file_path`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
    xxhash64,
)

from casemart.sources.journal import Journal
from casemart.sources.listing import list_skipped_files
from casemart.sources.storage import exists, literal_pattern, qualify_path
from casemart.sources.tables import (
    FILES_PER_BATCH,
    empty_table,
    file_stream_options,
    read_table,
    stream_table,
    table_path,
)

log = logging.getLogger(__name__)

DELIVERY_TABLE = "issue_files"

# The unique key of a delivery, and the sort order for deliveries of the same path.
DELIVERY_KEY = ("file_path", "delivery_id")
DELIVERY_ORDER = ("landed_at", "delivery_id")

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.[jJ][sS][oO][nN]"}


def _files_to_deliveries(files_df: DataFrame, folder: str) -> DataFrame:
    root = qualify_path(files_df.sparkSession, folder).rstrip("/") + "/"
    path_under_root = when(
        col("path").startswith(root), substr("path", lit(len(root) + 1))
    )
    relative_path = path_under_root.otherwise(substring_index("path", "/", -1))
    return files_df.select(
        xxhash64(relative_path, "modificationTime", "length").alias("delivery_id"),
        regexp_replace(relative_path, "^delivery=[^/]*/", "").alias("file_path"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def _find_empty_files(
    spark: SparkSession, folder: str, alert_dir: str | None
) -> DataFrame:
    """Return the zero-byte JSON files that Spark's scan omits. Alert once per distinct set of skipped files."""

    def emit_alert(subject: str, count: int, dedup_key: str) -> None:
        if alert_dir:
            Journal(spark, alert_dir, dedup_key).alert(subject, count)
        elif count:
            log.warning("In %s: %s, %d in all.", folder, subject, count)

    try:
        unread_df = list_skipped_files(spark, folder, ".json")
    except PythonException as error:
        log.warning(
            "PyArrow cannot list %s, so empty and skipped files go unnoticed: %s",
            folder,
            error,
        )
        emit_alert("unlisted_landing_folder", 1, "always")
        return empty_table(spark, _FILE_SCHEMA)
    skipped_stats_df = unread_df.filter(col("kind") == "skipped").agg(
        F.count("*"), F.hex(bit_xor(xxhash64("path")))
    )
    emit_alert("skipped_files", *skipped_stats_df.first())
    empty_files_df = unread_df.filter(col("kind") == "empty").drop("kind")
    return empty_files_df.withColumns(
        {"length": lit(0).cast("bigint"), "content": lit(b"")}
    )


def read_deliveries(
    spark: SparkSession,
    folder: str,
    file_paths: Sequence[str] = (),
    alert_dir: str | None = None,
) -> DataFrame:
    """Read deliveries from the folder's `issue_files` table if it exists, otherwise from its JSON files.

    If `file_paths` (relative to the folder) is given, only those files are read. `folder` may also
    be the path of a single JSON file. Without `alert_dir`, skipped files are only logged.
    """
    if exists(spark, table_path(folder, DELIVERY_TABLE)):
        deliveries_df = read_table(spark, folder, DELIVERY_TABLE)
        return (
            deliveries_df.filter(col("file_path").isin(*file_paths))
            if file_paths
            else deliveries_df
        )
    paths = [qualify_path(spark, f"{folder}/{path}") for path in set(file_paths)]
    scanned_df = spark.read.load(
        list(map(literal_pattern, paths or [folder])),
        "binaryFile",
        _FILE_SCHEMA,
        **_FILE_OPTIONS,
    )
    empty_files_df = _find_empty_files(spark, folder, alert_dir)
    return _files_to_deliveries(
        scanned_df.unionByName(
            empty_files_df.filter(col("path").isin(paths)) if paths else empty_files_df
        ),
        folder,
    )


class DeliveryStream:
    """Stream deliveries from a folder, with a bounded number of new files per micro-batch.

    Empty files enter the stream through a table under `state_dir`, which `catch_up` appends to.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_dir: str, alert_dir: str
    ):
        self.spark = spark
        self.folder = folder
        self.alert_dir = alert_dir
        self.empty_dir = f"{state_dir}/empty_files"
        self.is_table = exists(spark, table_path(folder, DELIVERY_TABLE))

    def rows(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the streaming DataFrame of deliveries, including the empty files that have landed so far."""
        if self.is_table:
            return stream_table(self.spark, self.folder, DELIVERY_TABLE)
        self.catch_up()
        options = {
            **_FILE_OPTIONS,
            **file_stream_options(maxFilesPerTrigger=files_per_batch),
        }
        files_df = self.spark.readStream.load(
            self.folder, "binaryFile", _FILE_SCHEMA, **options
        )
        return _files_to_deliveries(files_df, self.folder).unionByName(
            stream_table(self.spark, self.empty_dir, DELIVERY_TABLE)
        )

    def catch_up(self) -> None:
        """Rescan for empty and skipped files. Long-running streams call this after each micro-batch."""
        if self.is_table:
            return
        path = table_path(self.empty_dir, DELIVERY_TABLE)
        empty_files_df = _files_to_deliveries(
            _find_empty_files(self.spark, self.folder, self.alert_dir), self.folder
        )
        if exists(self.spark, path):
            empty_files_df = empty_files_df.join(
                read_table(self.spark, self.empty_dir, DELIVERY_TABLE),
                list(DELIVERY_KEY),
                "left_anti",
            )
            if empty_files_df.isEmpty():
                return
        empty_files_df.write.parquet(path, "append")
