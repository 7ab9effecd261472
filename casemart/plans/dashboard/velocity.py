"""Velocity metrics: mean time to identify (MTTI) and mean time to resolve (MTTR).

The builders take the output of `get_issues_with_resolution`. As in the fact table, means include
clamped and unknown durations as zeros, unless documented as covering resolved issues only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    lit,
    product,
    trunc,
    try_divide,
    when,
)

from casemart.functions.kpis import fill_unknown
from casemart.operators.calendar import compute_trailing_sums
from casemart.operators.joins import lookup
from casemart.operators.quantiles import exact_percentiles, build_histogram
from casemart.operators.rows import filter_not_null
from casemart.plans.star.departments import join_departments, get_department_names
from casemart.plans.star.issues import (
    enrich_issues,
    is_resolved,
    get_issues_with_resolution,
    snapshot_date,
)
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import materialize

TREND_DAYS = 30
PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def _subtotal_aggregates() -> list[Column]:
    """Return per-issue subtotals, used to pre-aggregate before a join fans out by department or label."""
    return [
        count("*").alias("issues"),
        count_if("is_open").alias("open_issues"),
        F.sum("days_to_identify").alias("to_identify"),
        F.sum("days_to_resolve").alias("to_resolve"),
    ]


def _volume_from_subtotals() -> list[Column]:
    return [F.sum("issues").alias("issues"), F.sum("open_issues").alias("open_issues")]


def _mean_days_from_subtotals() -> list[Column]:
    return [
        (F.sum("to_identify") / F.sum("issues")).alias("mtti_days"),
        (F.sum("to_resolve") / F.sum("issues")).alias("mttr_days"),
    ]


def compute_velocity_by_type(issues: DataFrame) -> DataFrame:
    """Compute MTTI and MTTR per issue type, plus MTTR over resolved issues only."""
    return issues.groupBy(fill_unknown("issue_type")).agg(
        count("*").alias("issues"),
        avg("days_to_identify").alias("mtti_days"),
        avg("days_to_resolve").alias("mttr_days"),
        count_if(is_resolved()).alias("resolved_issues"),
        avg(when(is_resolved(), col("days_to_resolve"))).alias("mttr_resolved_days"),
    )


def build_department_scorecard(issues: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate volume and velocity by department and creation month.

    An issue counts fully in each of its k departments, except in `weighted_issues`, where it
    counts as 1/k to keep that column additive across departments.
    """
    names = get_department_names(departments)
    bridge = lookup(
        names,
        names.groupBy("issue_id").agg(count("*").alias("departments")),
        "issue_id",
        "inner",
    )
    month = trunc("created_date", "month").alias("month_start")
    per_issue = (
        filter_not_null(issues, "created_date")
        .groupBy("issue_id", month)
        .agg(*_subtotal_aggregates())
    )
    weighted_count = F.sum(col("issues") / coalesce("departments", lit(1)))
    return (
        lookup(per_issue, bridge, "issue_id")
        .groupBy(fill_unknown("department_name"), "month_start")
        .agg(
            *_volume_from_subtotals(),
            weighted_count.alias("weighted_issues"),
            *_mean_days_from_subtotals(),
        )
    )


def compute_rolling_mttr(issues: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Compute the daily resolved count, plus the rolling count and MTTR over the last `days` days."""
    resolved_on = when(is_resolved(), col("resolution_date"))
    daily = (
        filter_not_null(
            issues.withColumn("calendar_date", resolved_on), "calendar_date"
        )
        .groupBy("calendar_date")
        .agg(count("*").alias("resolved"), F.sum("days_to_resolve").alias("days"))
    )
    return compute_trailing_sums(materialize(daily), days, ["resolved", "days"]).select(
        "calendar_date",
        col("resolved").alias("resolved_today"),
        col("trailing_resolved").alias(f"resolved_{days}d"),
        try_divide("trailing_days", "trailing_resolved").alias(f"mttr_{days}d"),
    )


def compute_velocity_by_label(
    issues: DataFrame, attributes: DataFrame, tags: DataFrame
) -> DataFrame:
    """Aggregate issue volume and velocity by attribute value and by tag."""
    label_cols = ["label_kind", "label_key", "label_value"]
    attribute_labels = attributes.select(
        "issue_id", lit("attribute"), "attribute_key", "attribute_value"
    )
    tag_labels = tags.filter(col("tag_value").isNotNull()).select(
        "issue_id", lit("tag"), lit("tag"), "tag_value"
    )
    labels = attribute_labels.toDF("issue_id", *label_cols).union(tag_labels).distinct()
    per_issue = issues.groupBy("issue_id").agg(*_subtotal_aggregates())
    labelled = lookup(labels, per_issue, "issue_id", "inner")
    return labelled.groupBy(label_cols).agg(
        *_volume_from_subtotals(), *_mean_days_from_subtotals()
    )


def compute_duration_percentiles(
    issues: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute the median and tail percentiles of known durations per department.

    Durations are whole days, so a histogram with one bin per day is exact and as compact as a quantile sketch.
    """
    is_identified = (
        col("occurred_date").isNotNull() & col("identified_date").isNotNull()
    )
    is_known = {"days_to_identify": is_identified, "days_to_resolve": is_resolved()}
    durations = [
        when(condition, col(name)).alias(name) for name, condition in is_known.items()
    ]
    per_issue = issues.groupBy("issue_id", *durations).agg(count("*").alias("rows"))
    with_departments = join_departments(per_issue, departments)
    unpivoted = with_departments.unpivot(
        ["department_name", "rows"], list(is_known), "measure_name", "days"
    )
    keys = ["department_name", "measure_name"]
    return exact_percentiles(
        build_histogram(unpivoted, keys, "days", weight="rows"),
        keys,
        "days",
        PERCENTILES,
    )


def compute_survival_curves(issues: DataFrame, snapshot: Column) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share still unresolved at each duration, per issue type.

    Open issues are censored at their age on the snapshot date. The windows run over one aggregated row per day.
    """
    days = datediff(
        when(col("is_open"), snapshot).otherwise(col("resolution_date")),
        "identified_date",
    )
    outcomes = (
        filter_not_null(issues.withColumn("days", days), "days")
        .groupBy(
            fill_unknown("issue_type"), greatest("days", lit(0)).alias("duration_days")
        )
        .agg(
            count_if(~col("is_open")).alias("resolved"),
            count_if("is_open").alias("censored"),
        )
    )
    type_window = Window.partitionBy("issue_type")
    at_risk = F.sum(col("resolved") + col("censored")).over(
        type_window.orderBy(desc("duration_days"))
    )
    survival = product(1 - col("resolved") / col("at_risk")).over(
        type_window.orderBy("duration_days")
    )
    return outcomes.withColumn("at_risk", at_risk).select(
        "issue_type",
        "duration_days",
        "at_risk",
        "resolved",
        "censored",
        survival.alias("unresolved_share"),
    )


def mtti_mttr_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days to identify and to resolve, per issue type."""
    return compute_velocity_by_type(
        get_issues_with_resolution(read_bronze(spark, data_dir))
    )


def mtti_mttr_by_department_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly scorecard: volume, open issues, MTTI and MTTR."""
    bronze = read_bronze(spark, data_dir)
    return build_department_scorecard(
        get_issues_with_resolution(bronze), bronze.departments
    )


def mttr_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 30-day throughput and MTTR for each day."""
    return compute_rolling_mttr(
        get_issues_with_resolution(read_bronze(spark, data_dir))
    )


def kpis_by_attribute_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and velocity for each custom attribute value and tag."""
    bronze = read_bronze(spark, data_dir)
    return compute_velocity_by_label(
        get_issues_with_resolution(bronze), bronze.attributes, bronze.tags
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histogram-based duration percentiles per department, since means can mislead on skewed data."""
    bronze = read_bronze(spark, data_dir)
    return compute_duration_percentiles(
        get_issues_with_resolution(bronze), bronze.departments
    )


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-resolve survival curves, which avoid the bias of excluding open issues."""
    bronze = read_bronze(spark, data_dir)
    return compute_survival_curves(
        get_issues_with_resolution(bronze), snapshot_date(enrich_issues(bronze.issues))
    )
