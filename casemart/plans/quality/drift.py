"""Reports on schema drift in delivered documents, which ingestion tolerates silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    transform_values,
)

from casemart.functions.jsontext import json_type
from casemart.functions.kpis import sum_or_zero
from casemart.operators.expectations import concat_matching_names
from casemart.plans.bronze.documents import parse_files
from casemart.sources.bronze import read_bronze
from casemart.sources.landing import DELIVERY_KEY, read_deliveries
from casemart.sources.schemas import CUSTOM_ATTRIBUTES_FIELD, DOCUMENT_FIELD_TYPES
from casemart.sources.storage import materialize

JSON_TYPES = ("array", "boolean", "number", "object", "string")


def detect_attribute_drift(
    deliveries: DataFrame, known_attributes: DataFrame
) -> DataFrame:
    """Report each delivered attribute key's JSON types, first and last landing times, and whether it is new."""
    files = parse_files(
        deliveries, f"struct<{CUSTOM_ATTRIBUTES_FIELD}: map<string, variant>>"
    )
    values = (
        files.select(
            "landed_at", explode(f"documents.{CUSTOM_ATTRIBUTES_FIELD}").alias("bag")
        )
        .select("landed_at", explode("bag").alias("attribute_key", "value"))
        .withColumn("json_type", json_type(col("value")))
    )
    key_stats = values.groupBy("attribute_key").agg(
        count("*").alias("document_count"),
        count_if(col("json_type").isNull()).alias("null_count"),
        concat_matching_names(
            {name: bool_or(col("json_type") == name) for name in JSON_TYPES}
        ).alias("json_types"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    known_keys = (
        known_attributes.select("attribute_key")
        .distinct()
        .withColumn("is_new", lit(False))
    )
    return key_stats.join(known_keys, "attribute_key", "left").fillna({"is_new": True})


def detect_field_drift(deliveries: DataFrame) -> DataFrame:
    """Report document and file coverage for each known or delivered top-level field."""
    # Append a null-key sentinel entry to every document so that its aggregated row holds the totals.
    entries = array_append(
        map_entries(transform_values("document", lambda _, value: value.isNull())),
        lit(None).cast("struct<key: string, value: boolean>"),
    )
    fields = (
        parse_files(deliveries, "map<string, string>")
        .select(*DELIVERY_KEY, "landed_at", explode("documents").alias("document"))
        .select(
            *DELIVERY_KEY, "landed_at", inline(entries).alias("member_name", "is_null")
        )
    )
    counts = materialize(
        fields.groupBy("member_name").agg(
            count("*").alias("present_count"),
            count_if("is_null").alias("null_count"),
            count_distinct(*DELIVERY_KEY).alias("files_with"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    totals = counts.filter(col("member_name").isNull())
    known = deliveries.sparkSession.range(1).select(
        explode(lit(list(DOCUMENT_FIELD_TYPES))).alias("member_name")
    )
    return (
        counts.filter(col("member_name").isNotNull())
        .join(known, "member_name", "full")
        .fillna(0)
        .select(
            "member_name",
            col("member_name").isin(*DOCUMENT_FIELD_TYPES).alias("is_known"),
            "present_count",
            "null_count",
            (
                totals.agg(sum_or_zero("present_count")).scalar() - col("present_count")
            ).alias("absent_count"),
            (totals.agg(sum_or_zero("files_with")).scalar() - col("files_with")).alias(
                "files_without"
            ),
            "first_landed_at",
        )
    )


def attribute_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which custom attribute keys are new since the first export and which have changed type."""
    deliveries = read_deliveries(spark, data_dir)
    return detect_attribute_drift(deliveries, read_bronze(spark, data_dir).attributes)


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report known fields missing from files and unknown fields that ingestion would silently ignore."""
    return detect_field_drift(read_deliveries(spark, data_dir))
