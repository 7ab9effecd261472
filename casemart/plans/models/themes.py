"""Cluster issues into recurring themes to identify systemic problems in the backlog."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    trim,
    when,
)
from pyspark.sql.types import StructType

from casemart.functions.kpis import CLOSED, status_or_default, sum_or_zero
from casemart.operators.joins import broadcast_if_small, lookup
from casemart.operators.keys import dense_key
from casemart.operators.rows import top_n_per_group
from casemart.plans.models.features import words
from casemart.sources.bronze import read_bronze
from casemart.sources.storage import scratch, stage

DEFAULT_THEME_COUNT = 60
TERMS_PER_LABEL = 4
# Terms are hashed into this many dimensions, so centroid size is independent of the corpus.
DIMENSIONS = 1 << 15

# Label for theme 0, assigned to issues with no words or tags.
NO_THEME = "(no theme)"

# Approximate bytes of title, details and tag text to process per task.
TASK_TEXT_BYTES_SETTING = "spark.casemart.taskTextBytes"
DEFAULT_TASK_TEXT_BYTES = 3 * 1024 * 1024


def _estimate_task_count(issues: DataFrame, tags: DataFrame) -> int:
    """Estimate the task count from raw text size. Spark uses compressed size, which is far below actual memory use."""
    spark = issues.sparkSession
    texts = issues.select(concat_ws(" ", "title", "details").alias("text")).union(
        tags.select("tag_value")
    )
    total_bytes = texts.agg(sum_or_zero(octet_length("text"))).first()[0]
    num_tasks = math.ceil(
        total_bytes
        / int(spark.conf.get(TASK_TEXT_BYTES_SETTING, str(DEFAULT_TASK_TEXT_BYTES)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def _repartition_if_needed(rows: DataFrame, num_tasks: int, *key: str) -> DataFrame:
    """Repartition by `key` into `num_tasks` partitions, or leave partitioning to Spark if one task is enough."""
    return rows.repartition(num_tasks, *key) if num_tasks > 1 else rows


def _compute_tfidf_weights(
    issues: DataFrame, tags: DataFrame, ids: DataFrame, num_tasks: int
) -> DataFrame:
    """Compute TF-IDF weights per issue id from its #tags and the words in all its rows. Title words count twice."""
    texts = issues.select("issue_id", "title", "details")
    texts = _repartition_if_needed(texts, num_tasks, *texts.columns).distinct()
    word_terms = texts.select(
        "issue_id", explode(concat(words("title"), words("title"), words("details")))
    )
    tag_terms = tags.select(
        "issue_id", concat(lit("#"), lower(trim("tag_value"))).alias("term")
    )
    tag_terms = _repartition_if_needed(
        tag_terms.filter(col("term") != "#"), num_tasks, "issue_id", "term"
    ).distinct()
    terms = lookup(tag_terms, ids, "issue_id", "left_semi").union(word_terms)
    counts = stage(
        _repartition_if_needed(terms, num_tasks, "issue_id", "term")
        .groupBy("issue_id", "term")
        .count()
    )
    idf = counts.groupBy("term").agg(
        log((ids.count() + 1) / count("*")).alias("rarity")
    )
    weight = (1 + log("count")) * col("rarity")
    weights = lookup(counts, broadcast_if_small(idf), "term").select(
        "issue_id", "term", weight.alias("weight")
    )
    return _repartition_if_needed(weights, num_tasks, "issue_id")


def _assign_clusters(weights: DataFrame, num_themes: int, seed: int) -> DataFrame:
    """Return the `cluster` and vector L2 norm (`length`) for each issue id with at least one term."""
    hash_buckets = weights.groupBy(
        "issue_id", pmod(F.hash("term"), DIMENSIONS).alias("index")
    )
    rows = hash_buckets.agg(F.sum("weight").alias("value")).groupBy("issue_id")
    rows = rows.agg(
        sort_array(collect_list(struct("index", "value"))).alias("cells"),
        sqrt(F.sum(col("value") ** 2)).alias("length"),
    )
    # Spark SQL has no constructor for MLlib sparse vectors, so parse one from its serialized form.
    vector_struct = expr(
        f"struct(struct(0 as type, {DIMENSIONS} as size, cells.index as indices, cells.value as values) as v)"
    )
    vector = from_json(to_json(vector_struct), StructType().add("v", VectorUDT()))["v"]
    vectors = stage(rows.select("issue_id", "length", vector.alias("features")))
    if vectors.isEmpty():
        return vectors.select("issue_id", "length", lit(0).alias("cluster"))
    k_means = KMeans(
        k=num_themes,
        distanceMeasure="cosine",
        maxIter=10,
        tol=1e-3,
        seed=seed,
        predictionCol="cluster",
    )
    return stage(k_means.fit(vectors).transform(vectors).drop("features"))


def _build_theme_labels(weights: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build each cluster's `theme_label` from its highest-weighted terms, using stop words only as a fallback."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    cluster_terms = lookup(weights, clusters, "issue_id").groupBy("cluster", "term")
    cluster_terms = cluster_terms.agg(
        F.sum(col("weight") / col("length")).alias("weight")
    )
    reweighted = cluster_terms.withColumn(
        "weight",
        when(array_contains(stop_words, col("term")), 0).otherwise(col("weight")),
    )
    top_terms = top_n_per_group(
        reweighted, ["cluster"], [desc("weight"), "term"], TERMS_PER_LABEL, "rank"
    )
    label_terms = top_terms.withColumn(
        "top", F.max("weight").over(Window.partitionBy("cluster"))
    ).filter("weight >= top / 3")
    return label_terms.groupBy("cluster").agg(
        array_join(sort_array(collect_list("term")), ", ").alias("theme_label")
    )


def cluster_themes(
    issues: DataFrame,
    tags: DataFrame,
    num_themes: int = DEFAULT_THEME_COUNT,
    *,
    seed: int = 7,
) -> DataFrame:
    """Assign each issue id to one of at most `num_themes` themes, using spherical k-means on text and tag TF-IDF.

    All terms are kept, with common ones down-weighted. Clusters with the same label are merged into one
    theme. Each row includes its theme's label and the theme's total and open issue counts.
    """
    with scratch(issues.sparkSession):
        is_open = bool_or(status_or_default("source_status") != CLOSED).alias("is_open")
        ids = stage(issues.groupBy("issue_id").agg(is_open))
        weights = _compute_tfidf_weights(
            issues, tags, ids, _estimate_task_count(issues, tags)
        )
        clusters = _assign_clusters(weights, num_themes, seed)
        labels = stage(_build_theme_labels(weights, clusters))
        theme_ids = dense_key(
            labels.select("theme_label").distinct(), ["theme_label"], "theme_id"
        )
        issue_themes = lookup(
            ids.join(clusters, "issue_id", "left"),
            labels.join(theme_ids, "theme_label"),
            "cluster",
        )
        assignments = issue_themes.select(
            "issue_id", "is_open", col("theme_id").cast("int"), "theme_label"
        )
        assignments = stage(
            assignments.fillna({"theme_id": 0, "theme_label": NO_THEME}), keep=True
        )
    sizes = assignments.groupBy("theme_id").agg(
        count("*").alias("theme_issues"), count_if("is_open").alias("theme_open_issues")
    )
    return lookup(assignments, sizes, "theme_id", "inner").select(
        *assignments.columns, "theme_issues", "theme_open_issues"
    )


def issue_theme_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster issues into recurring themes by their titles, details and tags."""
    bronze = read_bronze(spark, data_dir)
    return cluster_themes(bronze.issues, bronze.tags)
