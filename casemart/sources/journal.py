"""Append-only operational log of quarantine alerts and job stage outcomes.

Each record is one small JSON file, so a monitoring tool can watch the folder without Spark.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from casemart.sources.storage import exists, write_text
from casemart.sources.tables import empty_table

log = logging.getLogger(__name__)

_ALERT_SCHEMA = "recorded_at timestamp, subject string, count bigint"
_STAGE_SCHEMA = (
    "recorded_at timestamp, run_id string, stage string, status string, error string"
)


class Journal:
    """Records one run's alerts and stages in a job's folder. Replaying the same `run_id` does not duplicate alerts."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id or uuid.uuid4().hex

    def alert(self, subject: str, count: int) -> None:
        """Record an alert that `count` items need attention. Does nothing if `count` is 0."""
        path = f"{self.folder}/alerts/{subject}-{self.run_id}.json"
        if count and not exists(self.spark, path):
            log.warning("Alert in %s: %s, %d in all.", self.folder, subject, count)
            self._write(path, subject=subject, count=count)

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record a stage's start and outcome. On failure, also record an alert and re-raise the exception."""
        self.record(name, "started")
        try:
            yield
        except Exception as error:
            self.record(name, "failed", f"{type(error).__name__}: {error}")
            self.alert(f"failed_{name}", 1)
            raise
        self.record(name, "succeeded")

    def record(self, stage: str, status: str, error: str | None = None) -> None:
        """Append one record to the run log."""
        path = f"{self.folder}/run_log/{uuid.uuid4().hex}.json"
        self._write(path, run_id=self.run_id, stage=stage, status=status, error=error)

    def alerts(self) -> DataFrame:
        """Return the alerts from all runs."""
        return self._read("alerts", _ALERT_SCHEMA)

    def run_log(self) -> DataFrame:
        """Return the stage records from all runs."""
        return self._read("run_log", _STAGE_SCHEMA)

    def _write(self, path: str, **fields) -> None:
        record = {"recorded_at": datetime.now(timezone.utc).isoformat(), **fields}
        write_text(self.spark, path, json.dumps(record) + "\n")

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        return (
            self.spark.read.json(path, schema)
            if exists(self.spark, path)
            else empty_table(self.spark, schema)
        )
