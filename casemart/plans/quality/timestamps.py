"""UTC normalization and format auditing of timestamp strings in the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, substring

from casemart.functions.timetext import parse_timestamp, detect_time_format, utc_date
from casemart.sources.bronze import Bronze, read_bronze

ISSUE_TIME_FIELDS = ("created_at", "date_identified", "date_occurred")
EVENT_TIME_FIELDS = ("event_timestamp",)


def extract_timestamp_values(bronze: Bronze) -> DataFrame:
    """Unpivot the timestamp fields to one row per value, with its format (`time_shape`) and parsed `utc_ts`."""

    def unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
        return df.unpivot("issue_id", list(fields), "field_name", "raw_text")

    return (
        unpivot_fields(bronze.issues, ISSUE_TIME_FIELDS)
        .unionByName(unpivot_fields(bronze.events, EVENT_TIME_FIELDS))
        .withColumn("utc_ts", parse_timestamp("raw_text"))
        .select(
            "issue_id",
            "field_name",
            "raw_text",
            detect_time_format("raw_text", "utc_ts").alias("time_shape"),
            "utc_ts",
        )
    )


def audit_timestamp_formats(timestamp_values: DataFrame) -> DataFrame:
    """Aggregate the output of `extract_timestamp_values` by field and format."""
    local_date = substring("raw_text", 1, 10).try_cast("date")
    is_date_shifted = (col("time_shape") == "offset") & (
        utc_date("utc_ts") != local_date
    )
    format_stats = timestamp_values.groupBy("field_name", "time_shape").agg(
        count("*").alias("cell_count"),
        F.min("utc_ts").alias("earliest_ts"),
        F.max("utc_ts").alias("latest_ts"),
        count_if(is_date_shifted).alias("day_shifted"),
    )
    share = col("cell_count") / F.sum("cell_count").over(
        Window.partitionBy("field_name")
    )
    return format_stats.select(
        "field_name",
        "time_shape",
        "cell_count",
        share.alias("field_share"),
        "earliest_ts",
        "latest_ts",
        "day_shifted",
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all issue and event timestamps to UTC; unparseable values become null instead of raising."""
    return extract_timestamp_values(read_bronze(spark, data_dir))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each timestamp field's source formats and how often conversion to UTC changes the date."""
    return audit_timestamp_formats(
        extract_timestamp_values(read_bronze(spark, data_dir))
    )
