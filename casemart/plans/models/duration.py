"""Predict the days to resolve an issue from features available at intake."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    expm1,
    greatest,
    least,
    length,
    lit,
    log1p,
    substring_index,
    when,
    xxhash64,
)

from casemart.functions.kpis import sum_or_zero
from casemart.functions.timetext import full_match
from casemart.operators.joins import lookup
from casemart.operators.rows import union_all
from casemart.plans.models.features import (
    category_terms,
    is_held_out,
    text_terms,
    with_features,
)
from casemart.plans.star.issues import enrich_issues, is_resolved, with_activity
from casemart.sources.bronze import Bronze, read_bronze
from casemart.sources.storage import stage

# Smoothing pseudo-count: shrinks a label's effect towards zero as if this many average issues also had the label.
PRIOR_ROWS = 30


def _get_issue_labels(departments: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each issue's distinct departments and attribute values, bucketing numbers by order of magnitude."""
    value = col("attribute_value")
    magnitude = length(substring_index(value, ".", 1)).cast("string")
    bucketed_value = when(full_match(value, r"-?\d+(?:\.\d+)?"), magnitude).otherwise(
        value
    )
    label_dfs = [
        departments.select("issue_id", lit(True), xxhash64("department_name")),
        attributes.select(
            "issue_id", lit(False), xxhash64("attribute_key", bucketed_value)
        ),
    ]
    return union_all(
        df.toDF("issue_id", "is_department", "label_id") for df in label_dfs
    ).distinct()


def _compute_label_effects(
    labels: DataFrame, training: DataFrame, mean: float
) -> DataFrame:
    """Target-encode each issue's labels as one `effect`, the smoothed deviation of their outcomes from the mean.

    Department effects are averaged because departments share an issue; attribute effects are summed. A single
    value per issue avoids join fan-out: an id with many rows and labels costs O(rows + labels), not O(rows * labels).
    """
    residual_sum = F.sum(col("outcome") - mean)
    totals = training.groupBy("issue_id").agg(
        F.count("*").alias("rows"), residual_sum.alias("excess")
    )
    smoothed_effect = F.sum("excess") / (F.sum("rows") + PRIOR_ROWS)
    effects = (
        lookup(labels, totals, "issue_id", "inner")
        .groupBy("label_id")
        .agg(smoothed_effect.alias("effect"))
    )
    department_effect = coalesce(
        avg(when(col("is_department"), col("effect"))), lit(0.0)
    )
    attribute_effect = sum_or_zero(when(~col("is_department"), col("effect")))
    per_issue = lookup(labels, effects, "label_id", "inner").groupBy("issue_id")
    return per_issue.agg((department_effect + attribute_effect).alias("effect"))


def estimate_days_to_resolve(
    bronze: Bronze, prior_strength: float = 100.0, iterations: int = 15
) -> DataFrame:
    """Return `predicted_days` for every issue row, using a model of ln(1 + days).

    Label effects are estimated first, then a ridge regression on text, type and flags fits the
    residual. Status and events are used only to derive the target, never as features.
    """
    terms = concat(
        text_terms(),
        category_terms("issue_type", "impacts_customer", "is_external_issue"),
    )
    issues = with_activity(
        with_features(enrich_issues(bronze.issues), terms), events=bronze.events
    ).select(
        "issue_id",
        is_held_out("created_date").alias("is_held_out"),
        when(is_resolved(), col("days_to_resolve")).alias("actual_days"),
        "features",
    )
    df = stage(issues).withColumn("outcome", log1p("actual_days"))
    is_training = ~col("is_held_out") & col("actual_days").isNotNull()
    outcome_stats = df.filter(is_training).agg(
        F.count("*"), F.min("outcome"), avg("outcome"), F.max("outcome")
    )
    count, min_outcome, mean, max_outcome = outcome_stats.first()
    estimate = lit(mean or 0.0)
    if min_outcome != max_outcome:
        effects = _compute_label_effects(
            _get_issue_labels(bronze.departments, bronze.attributes),
            df.filter(is_training),
            mean,
        )
        df = lookup(df, stage(effects), "issue_id").fillna({"effect": 0.0})
        training = df.filter(is_training).withColumn(
            "label", col("outcome") - col("effect")
        )
        ridge = LinearRegression(
            regParam=prior_strength / count,
            standardization=False,
            maxIter=iterations,
            tol=1e-4,
        )
        df = ridge.fit(training).transform(df)
        estimate = greatest(
            least(col("effect") + col("prediction"), lit(max_outcome)), lit(min_outcome)
        )
    return df.select(
        "issue_id",
        "is_held_out",
        "actual_days",
        expm1(estimate).alias("predicted_days"),
    )


def predict_days_to_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on resolved issues and predict the resolution time of every issue."""
    return estimate_days_to_resolve(read_bronze(spark, data_dir))
