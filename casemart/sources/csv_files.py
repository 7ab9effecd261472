"""CSV readers and writers for reporting tools, using a lossless dialect.

Quotes are escaped by doubling per RFC 4180. Leading and trailing whitespace and line breaks are
preserved. Null is written as an empty field and an empty string as `""`.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casemart.session import run_concurrently
from casemart.sources.tables import write_and_count

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark also reads `""` as null unless `nullValue` is set to a sentinel that never occurs in the data.
_NULL_SENTINEL = "casemart-null-5b0e93c47a1f"


def write_csv(
    rows: DataFrame, folder: str, name: str, *, single_file: bool = False
) -> int:
    """Overwrite the CSV folder `name` and return the row count.

    `single_file` is for small tables: the rows are still computed in parallel, but a single task writes them.
    """

    def write(df: DataFrame) -> None:
        df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}")

    return write_and_count(rows.repartition(1) if single_file else rows, write)


def write_csv_tables(
    tables: Mapping[str, DataFrame], folder: str, *, single_file: bool = False
) -> dict[str, int]:
    """Write several tables as CSV concurrently and return their row counts by name."""
    return run_concurrently(
        {
            name: partial(write_csv, rows, folder, name, single_file=single_file)
            for name, rows in tables.items()
        }
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV folder written by `write_csv`."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": _NULL_SENTINEL,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(f"{folder}/{name}")
