"""Suggest a department for an issue from its text, using naive Bayes with counts kept in a DataFrame.

The model is sparse, with one row per co-occurring term and department. Each department's term frequencies
are interpolated with the corpus frequencies (Jelinek-Mercer smoothing), so an unseen term carries the same
penalty for every department and scoring needs only one join and one sum over the observed pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    md5,
    monotonically_increasing_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from casemart.functions.timetext import parse_date
from casemart.operators.joins import broadcast_if_small, lookup
from casemart.plans.models.features import is_held_out, text_terms
from casemart.plans.star.departments import get_department_names
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import scratch, stage

_DEPARTMENT_COLUMN = "department_name"


def _get_candidate_departments(labels: DataFrame) -> DataFrame:
    """Return the candidate departments with their number of training `examples`.

    Departments with identical issue sets always tie, so they are deduplicated to the first by name.
    """
    fingerprint = struct(
        *(bit_xor(xxhash64(lit(salt), "issue_id")) for salt in range(2))
    ).alias("issues")
    per_department = labels.groupBy(_DEPARTMENT_COLUMN).agg(
        fingerprint, F.sum("rows").alias("examples")
    )
    return (
        per_department.groupBy("issues", "examples")
        .agg(F.min(_DEPARTMENT_COLUMN).alias(_DEPARTMENT_COLUMN))
        .drop("issues")
    )


def _compute_log_likelihood_ratios(
    training: DataFrame, labels: DataFrame, smoothing: float
) -> DataFrame:
    """Compute the log-likelihood ratio per `term` and department, relative to a department without that term."""
    per_issue = (
        training.select("issue_id", explode("terms").alias("term"))
        .groupBy("issue_id", "term")
        .count()
    )
    counts = stage(
        lookup(per_issue, labels, "issue_id", "inner")
        .groupBy("term", _DEPARTMENT_COLUMN)
        .agg(F.sum("count").alias("both"))
    )
    df = counts
    for key, total_col in (("term", "of_term"), (_DEPARTMENT_COLUMN, "of_department")):
        df = lookup(df, counts.groupBy(key).agg(F.sum("both").alias(total_col)), key)
    lift = (
        col("both")
        / col("of_department")
        * counts.agg(F.sum("both")).scalar()
        / col("of_term")
    )
    return df.select(
        "term",
        _DEPARTMENT_COLUMN,
        log1p(lift * (1 - smoothing) / smoothing).alias("evidence"),
    )


def route_issues(
    issues: DataFrame, departments: DataFrame, smoothing: float = 0.85
) -> DataFrame:
    """Predict each issue's `suggested_department` from its title and details, breaking ties by ascending name.

    An issue with several departments is a training example for each. `smoothing`, strictly between 0 and 1,
    is the weight of the corpus frequencies in a department's term distribution.
    """
    text_hash = unhex(md5(to_json(struct("title", "details")))).alias("text")
    held_out = is_held_out(parse_date("created_at")).alias("is_held_out")
    with scratch(issues.sparkSession):
        names = stage(get_department_names(departments))
        tokenized = stage(
            issues.select(
                "issue_id",
                held_out,
                text_hash,
                array_distinct(text_terms()).alias("terms"),
            )
        )
        training = tokenized.filter(~col("is_held_out"))
        labels = lookup(
            names,
            training.groupBy("issue_id").agg(count("*").alias("rows")),
            "issue_id",
            "inner",
        )
        candidates = stage(
            _get_candidate_departments(labels).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        log_ratios = _compute_log_likelihood_ratios(
            training,
            lookup(labels, candidates, _DEPARTMENT_COLUMN, "left_semi"),
            smoothing,
        )
        model = broadcast_if_small(
            lookup(log_ratios, candidates, _DEPARTMENT_COLUMN).select(
                "term", "number", "evidence"
            )
        )

        texts = tokenized.select("text", "terms").dropDuplicates(["text"])
        matched = lookup(
            texts.select("text", explode("terms").alias("term")), model, "term", "inner"
        )
        # Among departments with no matching terms, only the most frequent can have the top score.
        most_frequent = (
            candidates.orderBy(desc("examples"), _DEPARTMENT_COLUMN)
            .limit(1)
            .select("number")
            .scalar()
        )
        fallback = texts.select(
            "text", most_frequent.alias("number"), lit(0.0).alias("evidence")
        )
        scores = (
            matched.drop("term")
            .unionByName(fallback)
            .groupBy("text", "number")
            .agg(F.sum("evidence").alias("sum"))
        )
        top_department = F.min(
            struct(-col("sum") - log("examples"), _DEPARTMENT_COLUMN)
        )[_DEPARTMENT_COLUMN].alias("suggested_department")
        suggestions = (
            lookup(scores, candidates, "number").groupBy("text").agg(top_department)
        )

        label_counts = names.groupBy("issue_id").agg(
            count("*").cast("int").alias("label_count")
        )
        routed = lookup(
            lookup(tokenized, suggestions, "text"), label_counts, "issue_id"
        ).fillna({"label_count": 0})
        return stage(
            routed.select(
                "issue_id", "is_held_out", "label_count", "suggested_department"
            ),
            keep=True,
        )


def suggest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a routing model on historical issues and suggest a department for every issue."""
    bronze = read_bronze(spark, data_dir)
    return route_issues(bronze.issues, bronze.departments)
