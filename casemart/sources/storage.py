"""Shared storage utilities: checkpoints, work folders and file operations that Spark does not provide.

Paths are resolved through the Hadoop FileSystem API, so they may be local, on HDFS or in an object store.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Folders created by `stage` within the innermost `scratch` block.
_STAGED_PATHS: ContextVar[list[str]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that is accessible to all executors.

    It is configured by `spark.checkpoint.dir`. Only local sessions fall back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="casemart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new work folder in shared storage."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    *,
    keep: bool = False,
    compression: str = "zstd",
    options: Mapping[str, int | str] | None = None,
) -> DataFrame:
    """Like `materialize`, but write Parquet to enable column pruning and accurate size estimates.

    Inside a `scratch` block, the files are deleted on exit unless `keep` is set.
    `options` are passed to the Parquet writer.
    """
    path = new_work_folder(rows.sparkSession, "stage")
    if not keep:
        _STAGED_PATHS.get([]).append(path)
    rows.write.options(**(options or {})).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders that `stage` created within the block."""
    staged_paths: list[str] = []
    token = _STAGED_PATHS.set(staged_paths)
    try:
        yield
    finally:
        _STAGED_PATHS.reset(token)
        for path in staged_paths:
            file_system, hadoop_path = _get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as reported by Spark's file sources."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{literal_pattern(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file without running a Spark job. It is written to a temporary path, then renamed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be created.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file without running a Spark job."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or a log record."""
    write_bytes(spark, path, text.encode())
