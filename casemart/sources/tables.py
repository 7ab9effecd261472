"""Read and write Parquet tables in a data folder, where table NAME is the file or folder `NAME.parquet`."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from casemart.session import run_concurrently
from casemart.sources.schemas import TABLE_SCHEMAS
from casemart.sources.storage import exists

# Micro-batch size limits: a file count for landing folders and a byte count for Parquet tables.
FILES_PER_BATCH = 1000
BATCH_BYTES_SETTING = "spark.casemart.batchBytes"
DEFAULT_BATCH_BYTES = 1024**3


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the merged schema of all its files, including undeclared fields."""
    return spark.read.option("mergeSchema", True).parquet(table_path(folder, name))


def file_stream_options(**batch_limits: int | str) -> dict[str, int | str]:
    """Return file stream options that apply the batch limits and effectively disable the file age cutoff."""
    return {**batch_limits, "maxFileAge": "36500d"}


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream an input table's new Parquet files. Each micro-batch is capped in bytes but has at least one file."""
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(
            f"A stream needs a plain table to which files are added: {table_path(folder, name)}"
        )
    options = file_stream_options(
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    )
    # The file stream source rejects a single-file path but accepts a glob pattern that matches it.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(table_path(folder, "{" + name + "}"))
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run a write and return its row count, collected in the same pass."""
    observation = Observation()
    write(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


def write_table(rows: DataFrame, folder: str, name: str) -> int:
    """Overwrite a job's output table and return the row count."""
    return write_and_count(
        rows, lambda df: df.write.parquet(table_path(folder, name), "overwrite")
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Write several output tables concurrently and return the row count of each."""
    return run_concurrently(
        {name: partial(write_table, df, folder, name) for name, df in tables.items()}
    )
