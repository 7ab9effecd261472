"""List the files that Spark's readers silently skip: empty files, hidden files and other file types."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from casemart.sources.storage import materialize, qualify_path

_SCHEMA = "path string, modified_millis bigint, kind string"


def list_skipped_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return `path`, `modificationTime` and `kind` for each file under `folder` that a scan for `suffix` would skip.

    `kind` is 'empty' for a matching zero-byte file and 'skipped' otherwise. Hadoop success markers
    and checksum files are excluded. Folders are listed breadth-first on the executors, and files
    that the scan would read are filtered out there.
    """
    root_uri = qualify_path(spark, folder).rstrip("/")

    # Nested so that it is pickled by value and executors do not need this package installed.
    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if root_uri.startswith("file:"):
            file_system = fs.LocalFileSystem()
            root_path = root_uri.removeprefix("file:")
        else:
            file_system, root_path = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", root_uri)
            )
        for uri in (
            uri for batch in batches for uri in batch.column("path").to_pylist()
        ):
            info = file_system.get_file_info(root_path + uri[len(root_uri) :])
            rows = []
            for entry in (
                [info]
                if info.is_file
                else file_system.get_file_info(
                    fs.FileSelector(info.path, allow_not_found=True)
                )
            ):
                subpath = entry.path[len(root_path) :]
                if not entry.is_file:
                    rows.append((root_uri + subpath, 0, "folder"))
                elif not re.fullmatch(r"_SUCCESS|\..*\.crc", entry.base_name):
                    is_match = entry.base_name.lower().endswith(
                        suffix
                    ) and not re.search(r"/(\.|_[^/=]*(/|$))", subpath)
                    if not (is_match and entry.size):
                        rows.append(
                            (
                                root_uri + subpath,
                                entry.mtime_ns // 1_000_000,
                                "empty" if is_match else "skipped",
                            )
                        )
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), names=["path", "modified_millis", "kind"]
                )

    level_df = entries_df = materialize(
        spark.range(0, 1, 1, 1)
        .select(lit(root_uri).alias("path"))
        .mapInArrow(list_folders, _SCHEMA)
    )
    while folder_count := (
        folders_df := level_df.filter(col("kind") == "folder")
    ).count():
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        level_df = materialize(
            folders_df.repartition(num_partitions).mapInArrow(list_folders, _SCHEMA)
        )
        entries_df = entries_df.union(level_df)
    modification_time = timestamp_millis("modified_millis").alias("modificationTime")
    return entries_df.filter(col("kind") != "folder").select(
        "path", modification_time, "kind"
    )
