"""Helpers for running vectorised code in Spark tasks, on Arrow batch slices of a fixed target size."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.sources.storage import new_work_folder, write_bytes

# Small enough for one slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute casemart to the executors once per SparkContext, so only the driver needs it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).resolve().parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_work_folder(spark, 'code')}/casemart-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Iterable]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. It must yield the columns of `schema` as arrays or lists."""
    ship_package(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def slice_batches(
    batches: Batches, column: str | int = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `size` bytes of a string or binary column."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch.column(column))
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
            + 64
        )
        slice_ids = (np.cumsum(lengths) - lengths) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Iterable], columns_ddl: str
) -> DataFrame:
    """Add or replace the columns in `columns_ddl`, computing them by applying `func` to slices of `text`."""
    added_schema = StructType.fromDDL(columns_ddl)
    passthrough = docs.drop(*added_schema.names)
    text_index = [name.lower() for name in passthrough.columns].index("text")

    def annotate_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, text_index):
            yield [*batch.columns, *func(batch.column(text_index).fill_null(""))]

    # Rename input columns by position, because mapInArrow parses a dot in a name as nested field access.
    renamed = passthrough.toDF(*map(str, range(len(passthrough.columns))))
    return map_batches(
        renamed, annotate_partition, StructType([*passthrough.schema, *added_schema])
    )
