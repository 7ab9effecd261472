"""Expose the stored tables as temporary views for analysts who work in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from casemart.jobs.marts import MART_SCHEMAS, read_mart
from casemart.sources.bronze import read_bronze_permissive
from casemart.sources.schemas import BRONZE_SCHEMAS


def register_views(
    spark: SparkSession, bronze_dir: str, mart_dir: str | None = None
) -> list[str]:
    """Register the bronze tables and, if `mart_dir` is given, the exported marts. Return the view names.

    A missing child table is reported and registered as an empty view, so queries that reference it still run.
    """
    bronze = read_bronze_permissive(spark, bronze_dir)
    views = {name: bronze.table(name) for name in BRONZE_SCHEMAS}
    if mart_dir is not None:
        views |= {name: read_mart(spark, mart_dir, name) for name in MART_SCHEMAS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
