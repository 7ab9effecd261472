"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    *"key row group count size node bucket score label line words tokens rank start quality copies".split(),
    *"payload head address leaf ids shard slot n_words n_lines detections predicted _range _origin a.b".split(),
)

_SYLLABLES = "ka lo mi nu pe ra si to vu ze bé dü".split()


def words(count: int, seed: int) -> list[str]:
    """Generate random lowercase words that do not tokenize as names, numbers or units."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    tokens, rng = text.split(" "), random.Random(seed)
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(num_edits, seed + 1_000_003)
    ):
        tokens[index] = word
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in CLASHING_NAMES if name not in df.columns),
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find(left), find(right)))
        parent[high] = low
    return {node: find(node) for node in parent}
