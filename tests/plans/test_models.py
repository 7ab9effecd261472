"""Test model quality on held-out issues and check that held-out labels do not leak into training."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, substring_index, when

from casemart.functions.timetext import parse_date
from casemart.plans.models import themes as theme_model
from casemart.plans.models.duration import (
    estimate_days_to_resolve,
    predict_days_to_resolve,
)
from casemart.plans.models.features import is_held_out
from casemart.plans.models.impact import predict_customer_impact, score_customer_impact
from casemart.plans.models.routing import route_issues, suggest_department
from casemart.plans.models.themes import cluster_themes
from casemart.sources.bronze import Bronze, read_bronze
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.tables import write_input_tables


def _get_sorted_column(scores, name):
    return scores.sort_values(["issue_id", name])[name].to_numpy()


def test_duration_model_beats_mean_baseline_without_label_leakage(spark, sample_dir):
    scores = predict_days_to_resolve(spark, sample_dir).toPandas()
    assert (
        np.isfinite(scores.predicted_days).all() and (scores.predicted_days >= 0).all()
    )
    labeled = scores.dropna(subset="actual_days")
    actual = np.log1p(labeled.actual_days)
    predicted = np.log1p(labeled.predicted_days)
    held_out = labeled.is_held_out

    def rmse(prediction):
        return np.sqrt((actual - prediction)[held_out].pow(2).mean())

    assert held_out.sum() >= 150 and rmse(predicted) <= 0.92 * rmse(
        actual[~held_out].mean()
    )

    bronze = read_bronze(spark, sample_dir)
    perturbed_date = when(
        is_held_out(parse_date("created_at")), "2020-01-01"
    ).otherwise(col("date_identified"))
    issues_df = bronze.issues.withColumn("date_identified", perturbed_date)
    perturbed_bronze = Bronze(
        lambda name: issues_df if name == "src_issues" else bronze.table(name)
    )
    perturbed_scores = estimate_days_to_resolve(perturbed_bronze).toPandas()
    assert perturbed_scores.actual_days.sum() > scores.actual_days.sum()
    assert _get_sorted_column(perturbed_scores, "predicted_days") == pytest.approx(
        _get_sorted_column(scores, "predicted_days")
    )


def test_impact_model_meets_auc_threshold_without_label_leakage(spark, sample_dir):
    scores = predict_customer_impact(spark, sample_dir).toPandas()
    assert scores.impact_probability.between(0, 1).all()
    held_out_scores = scores[scores.is_held_out].dropna(subset="impacts_customer")
    is_positive = held_out_scores.impacts_customer.astype(bool)
    mean_rank = held_out_scores.impact_probability.rank()[is_positive].mean()
    assert (
        len(held_out_scores) >= 150
        and (mean_rank - (is_positive.sum() + 1) / 2) / (~is_positive).sum() >= 0.75
    )

    flipped_label = col("impacts_customer") != is_held_out(parse_date("created_at"))
    perturbed_scores_df = score_customer_impact(
        read_bronze(spark, sample_dir).issues.withColumn(
            "impacts_customer", flipped_label
        )
    )
    assert _get_sorted_column(
        perturbed_scores_df.toPandas(), "impact_probability"
    ) == pytest.approx(_get_sorted_column(scores, "impact_probability"))


def test_routing_accuracy_is_robust_to_noisy_department_names(spark, sample_dir):
    bronze = read_bronze(spark, sample_dir)
    labeled_pairs = set(
        to_sorted_rows(bronze.departments.select("issue_id", "department_name"))
    )

    def compute_accuracy(departments_df):
        held_out_df = route_issues(bronze.issues, departments_df).where(
            "is_held_out and label_count > 0"
        )
        hits = [
            pair in labeled_pairs
            for pair in to_sorted_rows(
                held_out_df.select("issue_id", "suggested_department")
            )
        ]
        assert len(hits) >= 150
        return np.mean(hits)

    training_issue_id = (
        bronze.issues.where(~is_held_out(parse_date("created_at")))
        .agg(F.min("issue_id"))
        .first()[0]
    )
    noise_df = spark.range(20_000).select(
        lit(training_issue_id), lit(None).cast("string"), concat(lit("stray "), "id")
    )
    baseline_accuracy = compute_accuracy(bronze.departments)
    assert baseline_accuracy >= 0.65 and compute_accuracy(
        bronze.departments.union(noise_df)
    ) == pytest.approx(baseline_accuracy, abs=0.02)


def test_routing_uses_full_text_and_ignores_held_out_labels(spark, tmp_path):
    filler = "and so on " * 20_000
    cases = [
        ("a", "2025-01-01", filler + "invoice", "Finance", "Finance"),
        ("b", None, filler + "lawsuit", "Legal", "Legal"),
        ("c", "2025-01-05", filler + "lawsuit", "Secret", "Legal"),
        ("d", "2025-01-02", "invoice", None, "Finance"),
    ]
    data_dir = write_input_tables(
        tmp_path,
        src_issues=[
            {"issue_id": issue_id, "created_at": day, "details": text}
            for issue_id, day, text, _, _ in cases
        ],
        src_departments=[
            {"issue_id": issue_id, "department_name": name}
            for issue_id, _, _, name, _ in cases
        ],
    )
    suggestions_df = suggest_department(spark, data_dir).select(
        "issue_id", "suggested_department"
    )
    assert_rows_equal(suggestions_df, [(case[0], case[-1]) for case in cases])


def test_clustering_recovers_and_labels_synthetic_themes(spark, tmp_path):
    subjects = [
        "printer jam",
        "invoice total",
        "badge reader",
        "backup tape",
        "mail relay",
        "payroll export",
    ]
    issues = [
        {
            "issue_id": f"{subject}/{index}",
            "title": f"The {subject} failed",
            "details": f"Seen {index} times.",
        }
        for subject in subjects
        for index in range(10)
    ]
    tags = [
        {"issue_id": "printer jam/0", "tag_value": value}
        for value in (None, "", "once")
    ]
    issues += [issues[0], {"issue_id": "/"}]
    bronze = read_bronze(
        spark, write_input_tables(tmp_path, src_issues=issues, src_tags=tags)
    )
    assignments_df = cluster_themes(bronze.issues, bronze.tags, len(subjects))
    themes = to_sorted_rows(
        assignments_df.select(
            substring_index("issue_id", "/", 1), "theme_label", "theme_issues"
        ).distinct()
    )
    assert themes[0] == ("", "(no theme)", 1) and len(themes) == len(subjects) + 1
    assert all(
        set(label.split(", ")) == set(subject.split()) and size == 10
        for subject, label, size in themes[1:]
    )


def test_clustering_labels_dominant_theme_without_dropping_terms_or_rows(
    spark, tmp_path
):
    def make_term(group, index):
        return "".join(
            chr(97 + int(digit)) for digit in f"{group:02d}{index % 200:03d}"
        )

    issues = [
        {"issue_id": f"outage/{index}", "title": "payment outage"}
        for index in range(500)
    ]
    issues += [
        {
            "issue_id": f"{group}/{index}",
            "details": " ".join(
                make_term(group, 5 * index + offset) for offset in range(60)
            ),
        }
        for group in range(30)
        for index in range(40)
    ]
    issues += [
        {"issue_id": "outage/twice", "title": title}
        for title in ("payment outage", "~")
    ] + [{"issue_id": "tag"}]
    tags = [{"issue_id": "tag", "tag_value": "once"}]
    bronze = read_bronze(
        spark, write_input_tables(tmp_path, src_issues=issues, src_tags=tags)
    )
    labels = dict(
        to_sorted_rows(
            cluster_themes(bronze.issues, bronze.tags).select("issue_id", "theme_label")
        )
    )
    assert len(labels) == 1702 and "(no theme)" not in labels.values()
    assert {
        label for issue_id, label in labels.items() if issue_id.startswith("outage")
    } == {"outage, payment"}


def test_clustering_scales_partition_count_with_text_size(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.casemart.taskTextBytes": "1000"}
    )
    subjects = ["printer jam", "invoice total", "badge reader"]
    issues = [
        {"issue_id": f"{subject}/{index}", "title": subject}
        for subject in subjects
        for index in range(300)
    ]
    tags = [{"issue_id": "no such issue", "tag_value": "once"}]
    original_stage = theme_model.stage
    max_partition_sizes = []

    def stage_spy(df, **options):
        staged_df = original_stage(df, **options)
        if {"term", "features"} & set(df.columns):
            max_partition_sizes.append(
                max(
                    count
                    for _, count in staged_df.groupBy("_metadata.file_path")
                    .count()
                    .collect()
                )
            )
        return staged_df

    monkeypatch.setattr(theme_model, "stage", stage_spy)
    bronze = read_bronze(
        spark,
        write_input_tables(tmp_path, src_issues=[*issues, issues[0]], src_tags=tags),
    )
    assignments_df = cluster_themes(bronze.issues, bronze.tags, len(subjects))
    themes_df = assignments_df.select(
        substring_index("issue_id", "/", 1), "theme_label", "theme_issues"
    ).distinct()
    assert_rows_equal(
        themes_df,
        [(subject, ", ".join(sorted(subject.split())), 300) for subject in subjects],
    )
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 250
