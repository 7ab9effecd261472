"""Helpers for building small test inputs. Rows are dictionaries, and omitted columns default to null."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemart.sources.schemas import BRONZE_SCHEMAS, TABLE_SCHEMAS

INPUT_TABLES = (*BRONZE_SCHEMAS, "issue_files", "issue_feed", "pull_runs")


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def append_parquet_file(folder: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Add one Parquet file to an input table."""
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        path / f"part-{len(os.listdir(path)):03d}.parquet",
    )


def write_input_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the folder path. Tables not provided are written empty."""
    for name in INPUT_TABLES:
        append_parquet_file(folder, name, tables.get(name, ()))
    return str(folder)


def document(issue_id: str | None, **overrides) -> dict:
    """Build an issue document with valid defaults. `overrides` adds or replaces fields and may make it invalid."""
    return {
        "Id": issue_id,
        "Title": f"About {issue_id}",
        "RaisedAtTimestamp": "2025-01-01",
        **overrides,
    }


def serialize_documents(*documents: dict) -> str:
    """Serialize issue documents as a multi-line JSON export."""
    return json.dumps({"issues": documents}, indent=2)


def write_landing_file(
    landing_dir: Path, file_path: str, body: str, at_hour: float = 0
) -> None:
    """Write a file to the landing directory and set its modification time to `timestamp_at_hour(at_hour)`."""
    path = landing_dir / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode())
    os.utime(path, (timestamp_at_hour(at_hour).timestamp(),) * 2)


def version(
    version_id: int, issue_id: str, at_hour: float, owners: Sequence[str] = (), **fields
) -> dict:
    """Build an issue feed row with `updated_at` and `visible_at` set to `timestamp_at_hour(at_hour)`."""
    keys = {"version_id": version_id, "issue_id": issue_id}
    timestamps = {
        "updated_at": timestamp_at_hour(at_hour),
        "visible_at": timestamp_at_hour(at_hour),
    }
    return {
        **keys,
        **timestamps,
        "owners": [{"user": {"id": user_id}} for user_id in owners],
        **fields,
    }
