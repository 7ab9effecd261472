"""Approximate nearest neighbour search by inner product, using a random-projection forest.

The trees are built on a bounded sample, then every vector is assigned to one leaf in each tree.
Each query selects leaves to probe from a priority queue shared by all trees. Spark joins queries
and vectors on leaf, scores each candidate exactly, and merges the top-k results across leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
)

from casemart.llm import arrays
from casemart.llm.forest import Forest
from casemart.llm.frames import pack_into_blocks, join_blocks, workspace
from casemart.llm.tasks import Batches, map_batches
from casemart.operators.rows import top_n_per_group
from casemart.sources.storage import stage
from casemart.sources.tables import empty_table

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
# Components per block of vectors or queries. Each vector counts as at least 64 components.
_BLOCK_COMPONENTS = 131_072
_MIN_POINTS_PER_LEAF = 4
_MAX_BUFFERED_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class ForestSettings:
    """Index build parameters and the target recall for searches.

    The training sample is capped at `sample_rows` vectors and `sample_components` components, which
    also bounds tree depth and therefore forest size. Leaves hold about `leaf_size` vectors (default
    8 * sqrt(vector count)), or more if the sample is too small to split further. The number of leaves
    to probe is calibrated on the same sample. The index stores each vector once per tree.
    """

    trees: int = 4
    leaf_size: int | None = None
    recall: float = 0.96
    sample_rows: int = 65_536
    sample_components: int = 4_194_304
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """A forest, its training sample, vector blocks keyed by `leaf`, and the vector count per leaf."""

    forest: Forest
    sample: np.ndarray
    blocks: DataFrame
    leaf_sizes: dict[int, int]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the (`vec_id`, `embedding`) rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _group_by_leaf(vectors: DataFrame, assign_leaves) -> DataFrame:
    """Pack vectors into blocks keyed by `leaf`, once for each leaf returned by `assign_leaves`."""

    def assign_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield *batch.columns, assign_leaves(_to_matrix(batch.column("embedding")))

    schema = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, leaves array<long>"
    assigned = stage(map_batches(vectors, assign_partition, schema))
    exploded = assigned.select(explode("leaves").alias("leaf"), "vec_id", "embedding")
    return pack_into_blocks(
        exploded,
        "leaf",
        "vec_id",
        greatest(size("embedding"), lit(64)),
        _BLOCK_COMPONENTS,
    )


def _sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> np.ndarray:
    """Sample up to `max_rows` distinct vectors by smallest hash. A prefilter keeps the top-k input small."""
    hashed = vectors.select(
        "embedding",
        (shiftrightunsigned(xxhash64(lit(seed), "embedding"), 11) / 2**53).alias(
            "draw"
        ),
    )
    candidates = hashed.filter(
        col("draw") * hashed.agg(approx_count_distinct("draw")).first()[0]
        < 2 * max_rows + 100
    )
    cutoff = (
        candidates.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .scalar()
    )
    sample = (
        candidates.filter(col("draw") <= cutoff)
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    return _to_matrix(sample["embedding"].combine_chunks())


def build_index(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> VectorIndex | None:
    """Index the valid vectors of the most common dimension and stage the blocks. Return None if none are valid."""
    vectors = stage(filter_valid_vectors(vectors).distinct())
    norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
    dim_stats = vectors.groupBy(size("embedding").alias("dimensions")).agg(
        F.count("*").alias("count"), F.max(norm)
    )
    if (most_common := dim_stats.orderBy(desc("count"), "dimensions").first()) is None:
        return None
    dimensions, count, max_norm = most_common
    vectors = vectors.filter(size("embedding") == dimensions)

    sample_size = max(
        min(settings.sample_rows, settings.sample_components // dimensions), 1
    )
    sample = _sample_vectors(vectors, sample_size, settings.seed)
    num_leaves = min(
        count / (settings.leaf_size or 8 * math.sqrt(count)),
        len(sample) / _MIN_POINTS_PER_LEAF,
    )
    depth = max(round(math.log2(num_leaves)), 0)
    forest = Forest.grow(
        sample, max_norm, settings.trees if depth else 1, depth, settings.seed
    )
    broadcast_forest = vectors.sparkSession.sparkContext.broadcast(forest)
    blocks = stage(
        _group_by_leaf(
            vectors, lambda matrix: list(broadcast_forest.value.leaves_of(matrix))
        )
    )
    leaf_sizes = blocks.groupBy("leaf").agg(F.sum(size("items.vec_id")))
    return VectorIndex(forest, sample, blocks, dict(leaf_sizes.collect()))


def _select_probe_leaves(
    queries: np.ndarray, shared: Broadcast, visits: int, least: int
) -> list[list[int]]:
    """Select each query's first `visits` leaves, adding more until those of one tree contain `least` vectors."""
    forest, leaf_sizes = shared.value
    num_trees, tree_width = forest.thresholds.shape
    probe_leaves = [[] for _ in queries]
    for query, leaves in zip(queries, probe_leaves):
        candidates_per_tree = [0] * num_trees
        for leaf in forest.visits(query):
            leaves.append(leaf)
            candidates_per_tree[leaf // tree_width] += leaf_sizes.get(leaf, 0)
            if len(leaves) >= visits and max(candidates_per_tree) >= least:
                break
    return probe_leaves


def _top_k_in_block(queries: pa.StructArray, block: pa.StructArray, count: int) -> list:
    """Return query ids, vector ids and scores for a superset of each query's top `count` matches in a block.

    Matrix multiplication may round identical vectors differently, so it is only used to select
    candidates, with an error tolerance. Final scores are computed per pair, so they match across leaves.
    """
    block = block.take(np.argsort(block.field("vec_id").to_numpy(), kind="stable"))
    query_ids = queries.field("vec_id").to_numpy()
    vec_ids = block.field("vec_id").to_numpy()
    query_vectors = _to_matrix(queries.field("embedding"))
    vectors = _to_matrix(block.field("embedding"))
    # Among duplicates of a vector, only the `count` + 1 smallest ids can ever be returned.
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    group_order = np.argsort(group_ids, kind="stable")
    group_sizes = np.bincount(group_ids)
    keep_indices = np.sort(
        group_order[
            arrays.concat_ranges(np.zeros_like(group_sizes), group_sizes) <= count
        ]
    )
    vec_ids = vec_ids[keep_indices]
    vectors = vectors[keep_indices]

    approx_scores = query_vectors @ vectors.T
    not_self = query_ids[:, None] != vec_ids
    k = min(count, len(vec_ids))
    kth_scores = np.partition(np.where(not_self, approx_scores, -np.inf), -k, axis=1)[
        :, -k
    ]
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        not_self & (approx_scores >= (kth_scores - tolerance)[:, None])
    )
    scores = np.empty(len(rows))
    for offset in range(0, len(rows), len(query_vectors)):
        chunk = slice(offset, offset + len(query_vectors))
        scores[chunk] = (query_vectors[rows[chunk]] * vectors[columns[chunk]]).sum(
            axis=1
        )
    return [query_ids[rows], vec_ids[columns], scores]


def _merge_top_k(candidates: list[list[np.ndarray]], count: int) -> list[np.ndarray]:
    """Merge candidate lists, keeping the top `count` distinct vector ids per query."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[
        arrays.run_start_mask(query_ids[order]) | arrays.run_start_mask(vec_ids[order])
    ]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    query_starts = np.flatnonzero(arrays.run_start_mask(query_ids[order]))
    top_k = order[
        arrays.concat_ranges(
            query_starts, np.minimum(np.diff(query_starts, append=len(order)), count)
        )
    ]
    return [query_ids[top_k], vec_ids[top_k], scores[top_k]]


def _rerank(batches: Batches, count: int) -> Iterator[list]:
    """Score one partition's block pairs and merge their candidates before the shuffle."""
    buffer, num_buffered = [], 0
    for query_block, vector_block in (
        pair for batch in batches for pair in zip(*batch.columns)
    ):
        buffer.append(_top_k_in_block(query_block.values, vector_block.values, count))
        num_buffered += len(buffer[-1][0])
        if num_buffered > _MAX_BUFFERED_CANDIDATES:
            buffer = [_merge_top_k(buffer, count)]
            if (num_buffered := len(buffer[0][0])) > _MAX_BUFFERED_CANDIDATES // 2:
                yield buffer.pop()
                num_buffered = 0
    if buffer:
        yield _merge_top_k(buffer, count)


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = ForestSettings.recall,
) -> DataFrame:
    """Search the index for each query's `count` nearest vectors. See `nearest_neighbours` for the output."""
    queries = (
        filter_valid_vectors(queries)
        .filter(size("embedding") == index.sample.shape[1])
        .distinct()
    )
    broadcast = queries.sparkSession.sparkContext.broadcast(
        (index.forest, index.leaf_sizes)
    )
    visits = index.forest.visits_needed(index.sample, count, recall)
    probes = stage(
        _group_by_leaf(
            queries,
            partial(
                _select_probe_leaves, shared=broadcast, visits=visits, least=count + 1
            ),
        )
    )
    block_pairs = join_blocks(probes, index.blocks, "leaf").select("queries", "items")
    candidates = map_batches(
        block_pairs,
        partial(_rerank, count=count),
        "query_id long, vec_id long, score double",
    )
    scored = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_n_per_group(
        scored, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate top `count` vectors by inner product for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The output has `query_id`,
    a 1-based `rank`, `vec_id` and `score`, the exact inner product in double precision. Ties go to the
    smaller id, a query never matches its own id, and one with fewer than `count` candidates gets them all.

    Rows are skipped if the id or vector is null, if the vector is empty, all zeros or contains a null
    or non-finite value, or if its dimension is not the most common one. Rows are deduplicated, and an
    id with several vectors keeps its highest score. Empty input returns no rows.
    """
    with workspace(vectors.sparkSession):
        index = build_index(vectors, settings)
        if index is None:
            return empty_table(vectors.sparkSession, _RESULT_SCHEMA)
        return stage(search_index(index, queries, count, settings.recall), keep=True)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, count: int = 20
) -> float:
    """Return the fraction of the queries' true nearest neighbours that appear in `results`.

    Ground truth comes from a single-leaf forest, which performs a blockwise brute-force search.
    """
    exact = nearest_neighbours(vectors, queries, count, ForestSettings(sample_rows=1))
    total = exact.count()
    return (
        exact.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )
