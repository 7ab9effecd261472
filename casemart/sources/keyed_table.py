"""Upserts on plain Parquet, which does not support MERGE."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from casemart.operators.joins import (
    broadcast_if_small,
    broadcast_stored_if_small,
    lookup,
)
from casemart.operators.keys import assign_surrogate_keys
from casemart.sources.storage import literal_pattern, glob_paths, read_text, write_text
from casemart.sources.tables import empty_table

_COMMIT_MARKER = "_COMMITTED"

# Maximum number of keys for predicate pushdown, which lets the scan skip Parquet pages with no matching keys.
_MAX_PUSHDOWN_KEYS = 200
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class _Segment(NamedTuple):
    """A subfolder containing the upserts for versions `first` through `last`."""

    first: int
    last: int
    path: str


def _no_key_filter(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A merge-on-read Parquet table with atomic upserts by key.

    Each upsert writes only its own keys to a new segment, which becomes visible once its commit marker
    exists. An interrupted write therefore leaves the table unchanged. Readers resolve each key to its
    latest version and never see a partial write. Compaction is tiered: every `fold_every` segments of
    one tier are merged into one segment of the next, so each row is rewritten only a few times.

    A key may have multiple rows but must not contain nulls. Concurrent writers are not supported. Commit
    metadata (`notes`) is carried forward until overwritten and includes the `surrogate` key's high-water mark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | str,
        fold_every: int = 16,
        surrogate: str | None = None,
    ):
        if fold_every < 2:
            raise ValueError("It takes at least two upserts to fold.")
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fold_every = fold_every
        self.surrogate = surrogate
        # Set to an earlier version for time travel reads.
        self.as_of: float = math.inf

    @property
    def version(self) -> int:
        """The number of committed upserts, or 0 if the table has never been written."""
        return max((segment.last for segment in self._live_parts()), default=0)

    @property
    def notes(self) -> dict:
        """The metadata stored with the latest commit."""
        return self._notes_of(self._live_parts())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes don't change the returned DataFrame."""
        return self._current_rows(self._live_parts(), _no_key_filter)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys`, joining on the key columns present in `keys`.

        Files are sorted by key, so a small lookup reads only a few pages per key. Larger key sets filter
        the table during the scan, and require a shuffle only if they are too large to broadcast.
        """
        segments = self._live_parts()
        join_keys = [name for name in self.key if name in keys.columns]
        if not segments:
            return empty_table(self.spark, self.schema)
        requested_keys = broadcast_if_small(keys.select(join_keys).distinct())
        key_values = [row[0] for row in requested_keys.take(_MAX_PUSHDOWN_KEYS + 1)]
        is_primitive = all(isinstance(value, str | int | None) for value in key_values)
        predicate = (
            col(join_keys[0]).isin(key_values)
            if is_primitive and len(key_values) <= _MAX_PUSHDOWN_KEYS
            else lit(True)
        )
        return self._current_rows(
            segments,
            lambda rows: lookup(
                rows.filter(predicate), requested_keys, join_keys, "left_semi"
            ),
        )

    def with_keys(self, rows: DataFrame) -> DataFrame:
        """Fill null surrogate keys in natural key order, continuing from the stored high-water mark."""
        return assign_surrogate_keys(
            rows, self.key, self.surrogate, self.notes.get(self.surrogate, 0)
        )

    def upsert(self, rows: DataFrame, clear: DataFrame | None = None, **notes) -> int:
        """Replace the stored rows for every key in `rows`, and delete keys that appear only in `clear`.

        Columns missing from `rows` are stored as null. Returns the number of rows and tombstones written.
        If that is 0 and the table already exists, neither its data nor its `notes` change.
        """
        segments = self._live_parts()
        input_cols = set(rows.columns)
        version = segments[-1].last + 1 if segments else 1
        missing_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in self.schema
            if field.name not in input_cols
        }
        changes = rows.withColumns(missing_cols).select(
            *self.schema.names, lit(False).alias("_removed")
        )
        if clear is not None and segments:
            tombstones = clear.select(*self.key, lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(version))
        if rows_written := self._write(
            changes, version, version, self._notes_of(segments) | notes
        ):
            self._fold(version)
        return rows_written

    def insert_new(self, rows: DataFrame) -> int:
        """Insert the rows whose keys are not yet in the table, and return the number inserted."""
        return self.upsert(lookup(rows, self.read_keys(rows), self.key, "left_anti"))

    def obsolete_folders(self) -> list[str]:
        """List uncommitted segments and those superseded by compaction, which a retention job may delete between runs."""
        live_paths = {segment.path for segment in self._live_parts()}
        return [
            path
            for path in glob_paths(self.spark, self.folder, "[0-9]*-*-*")
            if path not in live_paths
        ]

    def _notes_of(self, segments: Sequence[_Segment]) -> dict:
        notes = (
            json.loads(
                read_text(self.spark, f"{segments[-1].path}/{_COMMIT_MARKER}") or "{}"
            )
            if segments
            else {}
        )
        if segments and self.surrogate and self.surrogate not in notes:
            # Earlier releases wrote empty commit markers, so recover the high-water mark from the data.
            notes[self.surrogate] = (
                self._read(segments).agg(F.max(self.surrogate)).first()[0] or 0
            )
        return notes

    def _current_rows(
        self, segments: Sequence[_Segment], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not segments:
            return empty_table(self.spark, self.schema)
        return (
            self._overlay(segments, key_filter)
            .filter(~col("_removed"))
            .select(self.schema.names)
        )

    def _overlay(
        self, segments: Sequence[_Segment], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest version of each key selected by `key_filter`. The large base segment is only filtered."""
        base = key_filter(self._read(segments[:1]))
        if len(segments) == 1:
            return base
        deltas = key_filter(self._read(segments[1:]))
        latest_versions = deltas.groupBy(self.key).agg(
            F.max("_version").alias("_version")
        )
        if key_filter is _no_key_filter:
            latest_versions = broadcast_stored_if_small(latest_versions)
        if len(segments) > 2:
            deltas = lookup(
                deltas, latest_versions, [*self.key, "_version"], "left_semi"
            )
        return lookup(base, latest_versions, self.key, "left_anti").unionByName(deltas)

    def _fold(self, version: int) -> None:
        span = 1
        while version % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span > 1:
            segments_to_compact = [
                segment
                for segment in self._live_parts()
                if segment.first > version - span
            ]
            self._write(
                self._overlay(segments_to_compact, _no_key_filter),
                segments_to_compact[0].first,
                version,
                self.notes,
            )

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_removed", "boolean")
            .add("_version", "integer")
        )
        return self.spark.read.schema(schema).parquet(
            *(literal_pattern(segment.path) for segment in segments)
        )

    def _write(
        self, rows: DataFrame, first_version: int, last_version: int, notes: dict
    ) -> int:
        path = (
            f"{self.folder}/{first_version:08d}-{last_version:08d}-{uuid.uuid4().hex}"
        )
        metrics = Observation()
        max_surrogate = coalesce(F.max(self.surrogate or lit(0)), lit(0)).alias(
            "greatest"
        )
        observed_df = rows.sortWithinPartitions(self.key).observe(
            metrics, count("*").alias("rows"), max_surrogate
        )
        observed_df.write.options(**_PARQUET_PAGE_OPTIONS).parquet(
            path, compression="zstd"
        )
        if self.surrogate:
            notes = {
                **notes,
                self.surrogate: max(
                    notes.get(self.surrogate, 0), metrics.get["greatest"]
                ),
            }
        if metrics.get["rows"] or first_version == 1:
            write_text(self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(notes))
        return metrics.get["rows"]

    def _live_parts(self) -> list[_Segment]:
        """Return the committed segments that have not been superseded by compaction, oldest first."""
        committed_segments, live_segments = [], []
        for marker in glob_paths(self.spark, self.folder, f"*/{_COMMIT_MARKER}"):
            path = marker.rpartition("/")[0]
            first_version, last_version, _ = path.rpartition("/")[2].split("-")
            committed_segments.append(
                _Segment(int(first_version), int(last_version), path)
            )
        for segment in sorted(
            committed_segments, key=lambda segment: (segment.first, -segment.last)
        ):
            if segment.last <= self.as_of and (
                not live_segments or segment.first > live_segments[-1].last
            ):
                live_segments.append(segment)
        return live_segments
