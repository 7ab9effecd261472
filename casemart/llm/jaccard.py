"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based exact set similarity search" (2021):

1. Deduplicate identical texts into one node. Prune nodes that have too many unshared shingles
   to reach the similarity threshold.
2. Partition similar nodes into groups and store each group with the union of its tokens,
   splitting large groups into blocks.
3. Use each node as a query. Its rarest tokens select candidate groups from the token-group matrix,
   and its overlap with a group's union is an upper bound on its overlap with any member.
4. Verify a query against a group's individual members only if that bound meets the threshold.

A token is the 64-bit hash of a shingle, and a link is a pair that meets the threshold. Each task counts
its links and reduces them to a spanning forest, so the pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from casemart.llm import arrays
from casemart.llm.frames import (
    digest,
    document_key,
    filter_by_keys,
    pack_into_blocks,
    join_blocks,
    temp_column_name,
    workspace,
)
from casemart.llm.tasks import Batches, map_batches, slice_batches
from casemart.operators.graph import connected_components
from casemart.operators.joins import lookup
from casemart.sources.storage import stage

# Bytes of text whose shingles are counted at once: per run (input slice) before the shuffle, per bucket after it.
_BYTES_PER_RUN = 8 * 1024 * 1024
_BYTES_PER_BUCKET = 4 * 1024 * 1024
# Minimum token cost of a set when packing blocks, which also caps the number of sets per block.
_MIN_COST = 256
_COLUMNS_PER_BATCH = 4096
_KEYS_PER_NODE = 3
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class Similarity:
    """Join settings: texts match if their `words`-word shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer words forms a single
    shingle. `block_tokens` limits how much of a group a task holds in memory and does not affect the result.
    """

    words: int = 5
    percent: int = 75
    block_tokens: int = 131_072

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100."
            )

    def reached(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing `overlap` tokens meet the threshold. Accepts arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    content, word_lengths, word_counts = arrays.split_words(texts)
    word_hashes = arrays.hash_runs(arrays.lower_ascii(content), word_lengths)
    shingles, _ = arrays.hash_windows(word_hashes, word_counts, width)
    sets = np.split(shingles, np.cumsum(np.maximum(word_counts - width + 1, 0))[:-1])
    offsets = arrays.lengths_to_offsets(word_counts)
    for i in np.flatnonzero((word_counts > 0) & (word_counts < width)):
        sets[i], _ = arrays.hash_windows(
            word_hashes[offsets[i] : offsets[i + 1]], word_counts[[i]], word_counts[i]
        )
    return [tokens[arrays.run_start_mask(tokens)] for tokens in map(np.sort, sets)]


def _partition_tokens(batches: Batches, width: int, buckets: int) -> Iterator[list]:
    """Hash-partition the tokens of each run of texts, emitting one row per bucket and run.

    A token repeated within a run is already known to be shared, so it is emitted once without its nodes.
    This keeps very common shingles from skewing a bucket. Tokens are truncated to 32 bits within a bucket:
    a collision makes a token look shared, which can retain an extra candidate but never drops one.
    """
    for run in slice_batches(batches, size=_BYTES_PER_RUN):
        sets = [
            tokens
            for batch in slice_batches([run])
            for tokens in build_shingle_sets(batch.column("text"), width)
        ]
        hashes = np.concatenate(sets)
        nodes = np.repeat(run.column("node").to_numpy(), [len(s) for s in sets])
        tokens = (hashes >> _HALF_BITS) * np.uint64(
            buckets
        ) >> _HALF_BITS << _HALF_BITS | hashes.astype(np.uint32)
        order = np.argsort(tokens)
        is_first = arrays.run_start_mask(tokens[order])
        is_unique = is_first & np.append(is_first[1:], True)
        shared_tokens = tokens[order[is_first & ~is_unique]]
        unique_idx = np.sort(order[is_unique])
        unique_idx = unique_idx[
            np.argsort(
                (tokens[unique_idx] >> _HALF_BITS).astype(np.min_scalar_type(buckets)),
                kind="stable",
            )
        ]
        tokens, nodes = tokens[unique_idx], nodes[unique_idx]

        node_starts = np.flatnonzero(
            arrays.run_start_mask(tokens >> _HALF_BITS) | arrays.run_start_mask(nodes)
        )
        bucket_ids = np.union1d(
            tokens[node_starts] >> _HALF_BITS, shared_tokens >> _HALF_BITS
        )
        yield (
            bucket_ids.astype(np.int64),
            pa.repeat(run.column("node")[0], len(bucket_ids)),
            _pack_by_bucket(nodes[node_starts], tokens[node_starts], bucket_ids),
            _pack_by_bucket(
                np.diff(node_starts, append=len(nodes)).astype(np.int32),
                tokens[node_starts],
                bucket_ids,
            ),
            _pack_by_bucket(tokens.astype(np.uint32), tokens, bucket_ids),
            _pack_by_bucket(shared_tokens.astype(np.uint32), shared_tokens, bucket_ids),
        )


def _pack_by_bucket(
    values: np.ndarray, tokens: np.ndarray, buckets: np.ndarray
) -> pa.Array:
    """Group values by their token's bucket and pack each group as bytes. `tokens` must be sorted by bucket."""
    return arrays.pack(
        values, np.append(np.searchsorted(tokens >> _HALF_BITS, buckets), len(values))
    )


def _count_unshared_tokens(bucket: pa.Table) -> pa.Table:
    """For each row in a bucket, count the tokens unique to each of its nodes."""
    dtypes = {"held": np.int32, "tokens": np.uint32, "shared": np.uint32}
    (token_counts, offsets), (tokens, _), (shared_tokens, _) = (
        arrays.unpack(bucket[name].combine_chunks(), dtype)
        for name, dtype in dtypes.items()
    )
    postings = np.concatenate([tokens, shared_tokens]).astype(np.uint64) << _HALF_BITS
    postings |= arrays.owners(np.append(token_counts, len(shared_tokens))).astype(
        np.uint64
    )
    postings.sort()
    is_first = arrays.run_start_mask(postings >> _HALF_BITS)
    unshared_owners = postings[is_first & np.append(is_first[1:], True)].astype(
        np.uint32
    )
    unshared_counts = np.bincount(unshared_owners, minlength=len(token_counts) + 1)[
        :-1
    ].astype(np.int32)
    return bucket.select(["run", "nodes"]).append_column(
        "private", arrays.pack(unshared_counts, offsets)
    )


def _sum_unshared_counts(run: pa.Table) -> pa.Table:
    """Sum the unshared token counts across buckets for each node in a run."""
    nodes, node_idx = np.unique(
        arrays.unpack(run["nodes"].combine_chunks(), np.int64)[0], return_inverse=True
    )
    counts, _ = arrays.unpack(run["private"].combine_chunks(), np.int32)
    return pa.table(
        {
            "node": nodes,
            "private": np.bincount(node_idx, counts, len(nodes)).astype(np.int64),
        }
    )


def _build_node_sets(batches: Batches, width: int) -> Iterator[list]:
    for batch in slice_batches(batches):
        sets = build_shingle_sets(batch.column("text"), width)
        sizes = np.array([len(tokens) for tokens in sets])
        tokens = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(sizes), np.concatenate(sets).view(np.int64)
        )
        yield batch.column("node"), batch.column("copies"), sizes, tokens


def _compute_set_sizes(batches: Batches, width: int) -> Iterator[list]:
    for nodes, _, sizes, _ in _build_node_sets(batches, width):
        yield nodes, sizes


def _find_candidate_sets(
    texts: DataFrame, sizes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return nodes that share enough tokens to match, with their shared `tokens` (rarest first) and group `keys`."""
    num_buckets = (texts.agg(F.sum("bytes")).first()[0] or 0) // _BYTES_PER_BUCKET + 1
    num_buckets = max(
        num_buckets, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_tokens = partial(
        _partition_tokens, width=similarity.words, buckets=num_buckets
    )
    schema = (
        "bucket long, run long, nodes binary, held binary, tokens binary, shared binary"
    )
    postings = map_batches(texts.select("node", "text"), partition_tokens, schema)
    bucket_counts = postings.groupBy("bucket").applyInArrow(
        _count_unshared_tokens, "run long, nodes binary, private binary"
    )
    unshared_counts = bucket_counts.groupBy("run").applyInArrow(
        _sum_unshared_counts, "node long, private long"
    )
    enough_shared = 100 * (
        col("size") - coalesce("private", lit(0))
    ) >= similarity.percent * col("size")
    candidates = (
        sizes.join(unshared_counts, "node", "left")
        .filter(enough_shared & (col("size") > 0))
        .select("node")
    )

    candidate_texts = filter_by_keys(
        texts.select("node", "copies", "text"), col("node"), stage(candidates)
    )
    schema = "node long, copies long, size long, tokens array<long>"
    sets = stage(
        map_batches(
            candidate_texts, partial(_build_node_sets, width=similarity.words), schema
        )
    )
    node_tokens = sets.select("node", explode("tokens").alias("token"))
    frequencies = node_tokens.groupBy("token").count().filter(col("count") > 1)
    ranked = lookup(node_tokens, frequencies, "token", "inner").groupBy("node")
    ranked = ranked.agg(
        sort_array(collect_list(struct("count", "token"))).alias("ranked")
    )
    # Take min-hashes from tokens near the node's median frequency to exclude rare edits and common boilerplate.
    near_median_expr = "filter(ranked, each -> each.count * 2 >= median and each.count <= median * 2).token"
    keyed = ranked.withColumn(
        "median", expr("ranked[int(size(ranked) div 2)].count")
    ).select(
        "node",
        col("ranked.token").alias("tokens"),
        F.slice(sort_array(expr(near_median_expr)), 1, _KEYS_PER_NODE).alias("keys"),
    )
    return sets.drop("tokens").join(keyed, "node")


def _set_cost() -> Column:
    return greatest("size", lit(_MIN_COST))


def _find_connected_groups(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """For hot keys that exceed one block, build connected components from the nodes matching each key's centre."""
    keyed = sets.withColumn("key", explode("keys"))
    key_costs = keyed.groupBy("key").agg(F.sum(_set_cost()).alias("load"))
    keyed = filter_by_keys(
        keyed,
        col("key"),
        key_costs.filter(col("load") > similarity.block_tokens).select("key"),
    )
    centrality = struct(F.size("tokens") / col("size"), "node")
    centres = keyed.groupBy("key").agg(
        max_by(struct("node", "size", "tokens"), centrality).alias("centre")
    )
    overlap = F.size(array_intersect("tokens", "centre.tokens")).cast("long")
    pairs = lookup(keyed, centres, "key").filter(col("node") != col("centre.node"))
    matches = pairs.filter(similarity.reached(overlap, col("size"), col("centre.size")))
    return connected_components(
        matches.select(col("node").alias("source"), col("centre.node").alias("target"))
    )


def _assign_candidate_groups(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each `node` with every `group` that may contain a match, using prefix and positional filtering.

    The rarest token shared by two matching sets is in both prefixes, so the matrix only needs prefix
    tokens. The number of tokens remaining from that position in either set bounds their overlap.
    """
    size = col("size")
    shared_count = F.size("tokens").cast("long")
    postings = sets.select(
        "node",
        "group",
        size,
        shared_count.alias("shared"),
        posexplode("tokens").alias("no", "token"),
    )
    postings = postings.withColumn("rest", col("shared") - col("no"))
    prefixes = postings.filter(100 * col("rest") >= similarity.percent * size)
    # Size of the largest set that could still match if this were the first shared token.
    max_size = expr(
        f"({100 + similarity.percent} * rest) div {similarity.percent} - size"
    )
    matrix = prefixes.groupBy("token", "group").agg(
        F.min(size).alias("smallest"), F.max(max_size).alias("largest")
    )
    hits = lookup(prefixes.drop("group"), matrix, "token", "inner")
    return (
        hits.filter((col("smallest") <= max_size) & (size <= col("largest")))
        .select("node", "group")
        .distinct()
    )


def _to_sparse_indices(
    sets: pa.StructArray, union: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero row and column indices of the set-token matrix, whose columns are the sorted `union`."""
    token_lists = sets.field("tokens")
    tokens = token_lists.flatten().to_numpy()
    rows = arrays.owners(token_lists.value_lengths().to_numpy())
    columns = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
    in_union = union[columns] == tokens
    return rows[in_union], columns[in_union]


def _to_dense_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, column_range: range
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(column_range)), np.float32)
    in_range = (columns >= column_range.start) & (columns < column_range.stop)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix


def _find_spanning_edges(
    adjacency: np.ndarray, queries: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query and member with its component's smallest member. `adjacency` must have no empty row or column."""
    member_labels = members
    sentinel = np.iinfo(np.int64).max
    while True:
        query_labels = np.where(adjacency, member_labels, sentinel).min(axis=1)
        new_labels = np.where(adjacency, query_labels[:, None], sentinel).min(axis=0)
        if np.array_equal(new_labels, member_labels):
            return np.concatenate([queries, members]), np.concatenate(
                [query_labels, member_labels]
            )
        member_labels = new_labels


def _search_group(
    queries: pa.StructArray,
    members: pa.StructArray,
    union: np.ndarray,
    similarity: Similarity,
):
    """Return edge sources, targets and each query's count of matching documents in this block, or None if no match."""
    query_sizes = queries.field("size").to_numpy()
    member_sizes = members.field("size").to_numpy()
    rows, columns = _to_sparse_indices(queries, union)
    upper_bounds = np.bincount(rows, minlength=len(query_sizes))
    is_candidate = similarity.reached(
        upper_bounds, query_sizes, np.maximum(upper_bounds, member_sizes.min())
    )
    if not is_candidate.any():
        return None

    query_coords = (np.cumsum(is_candidate)[rows] - 1)[is_candidate[rows]], columns[
        is_candidate[rows]
    ]
    nodes = queries.field("node").to_numpy()[is_candidate]
    member_nodes = members.field("node").to_numpy()
    member_coords = _to_sparse_indices(members, union)
    overlaps = np.zeros((len(nodes), len(members)), np.int64)
    for start in range(0, len(union), _COLUMNS_PER_BATCH):
        column_range = range(start, min(start + _COLUMNS_PER_BATCH, len(union)))
        overlaps += (
            _to_dense_matrix(*query_coords, len(nodes), column_range)
            @ _to_dense_matrix(*member_coords, len(members), column_range).T
        ).astype(np.int64)
    adjacency = similarity.reached(
        overlaps, query_sizes[is_candidate, None], member_sizes
    ) & (nodes[:, None] != member_nodes)
    if not adjacency.any():
        return None
    query_mask = adjacency.any(axis=1)
    member_mask = adjacency.any(axis=0)
    link_counts = np.concatenate(
        [
            adjacency[query_mask] @ members.field("copies").to_numpy(),
            np.zeros(member_mask.sum(), np.int64),
        ]
    )
    return (
        *_find_spanning_edges(
            adjacency[query_mask][:, member_mask],
            nodes[query_mask],
            member_nodes[member_mask],
        ),
        link_counts,
    )


def _search_groups(batches: Batches, similarity: Similarity) -> Iterator[list]:
    for batch in batches:
        results = (
            _search_group(
                queries.values, members.values, union.values.to_numpy(), similarity
            )
            for queries, members, union in zip(*batch.columns)
        )
        if matches := [result for result in results if result]:
            yield map(np.concatenate, zip(*matches))


def _find_similarity_edges(
    sets: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return edges (`source`, `target`) spanning the similarity graph; `links` sums to each source's link count."""
    sets = sets.withColumn("group", col("keys")[0])
    seed_components = None
    if not count_links:
        seed_components = stage(_find_connected_groups(sets, similarity))
        # Node IDs are non-negative, so setting the sign bit keeps group keys from colliding with component IDs.
        fallback_group = col("group").bitwiseOR(-(2**63))
        sets = sets.join(seed_components, "node", "left").withColumn(
            "group", coalesce("component", fallback_group)
        )
    candidates = _assign_candidate_groups(sets, similarity)
    if seed_components is not None:
        candidates = candidates.join(
            seed_components.toDF("node", "group"), ["node", "group"], "left_anti"
        )
    candidates = stage(candidates)

    def build_blocks(df: DataFrame) -> DataFrame:
        return pack_into_blocks(
            df, "group", "node", _set_cost(), similarity.block_tokens
        )

    members = lookup(sets, candidates.select("group").distinct(), "group", "left_semi")
    groups = build_blocks(members.select("group", "node", "size", "copies", "tokens"))
    groups = stage(
        groups.withColumn("union", sort_array(array_distinct(flatten("items.tokens"))))
    )
    queries = stage(
        build_blocks(
            lookup(candidates, sets.select("node", "size", "tokens"), "node", "inner")
        )
    )
    block_pairs = join_blocks(queries, groups, "group").select(
        "queries", "items", "union"
    )
    edges = map_batches(
        block_pairs,
        partial(_search_groups, similarity=similarity),
        "source long, target long, links long",
    )
    return (
        edges
        if seed_components is None
        else edges.union(seed_components.select("node", "component", lit(0)))
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, count_links: bool, *extra_cols: Column
) -> DataFrame:
    """Assign each row its `n_shingles`, `component_id`, `n_links` and a non-null `component`."""
    text = concat_ws("", "text")
    hashed_docs = docs.select(
        "doc_id", digest(text).alias("digest"), text.alias("text"), *extra_cols
    )
    deduped = hashed_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("copies"),
        first("text").alias("text"),
    )
    texts = stage(
        deduped.withColumns(
            {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
        )
    )
    compute_sizes = partial(_compute_set_sizes, width=similarity.words)
    sizes = stage(
        map_batches(
            texts.select("node", "copies", "text"),
            compute_sizes,
            "node long, size long",
        )
    )
    edges = stage(
        _find_similarity_edges(
            stage(_find_candidate_sets(texts, sizes, similarity)),
            similarity,
            count_links,
        )
    )

    link_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges).join(
        texts.select("node", "first_id"), "node"
    )
    min_ids = components.groupBy("component").agg(
        F.min("first_id").alias("smallest_id")
    )
    nodes = texts.drop("text").join(sizes, "node").join(link_counts, "node", "left")
    nodes = nodes.join(
        lookup(components.drop("first_id"), min_ids, "component"), "node", "left"
    )
    has_words = col("size") > 0
    output_cols = {
        "n_shingles": col("size"),
        "component": coalesce("component", "node"),
        "component_id": when(has_words, coalesce("smallest_id", "first_id")).otherwise(
            col("doc_id")
        ),
        "n_links": when(
            has_words, coalesce("links", lit(0)) + col("copies") - 1
        ).otherwise(0),
    }
    return lookup(hashed_docs.drop("text"), nodes, "digest").withColumns(output_cols)


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `n_links` is the number
    of other rows it matches. Counting links is quadratic in the number of blocks in a cluster of distinct
    near-duplicates. With `count_links=False`, `n_links` is omitted and such a cluster takes linear time:
    it is merged into one component up front, so its members need not be compared pairwise.

    Null or blank texts have no shingles and match nothing, not even each other. Texts may be of any
    length. Duplicate rows match each other. Nulls are ignored when choosing the smallest `doc_id`.
    Empty input returns no rows. Other columns are ignored.
    """
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    with workspace(docs.sparkSession):
        return stage(
            _assign_components(docs, similarity, count_links).select(columns), keep=True
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each connected component, preserving all columns.

    Rows without words match nothing and are retained. Rows with the same `doc_id` and text are deduplicated.
    """
    with workspace(docs.sparkSession):
        components = _assign_components(
            docs, similarity, False, document_key().alias("key")
        )
        groups = components.groupBy(
            "component", when(col("n_shingles") == 0, col("key"))
        )
        first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"]
        retained_keys = stage(
            groups.agg(first_key.alias("kept")).select("kept"), keep=True
        )
    key_col = temp_column_name(docs)
    deduped = docs.select(
        document_key().alias(key_col), struct("*").alias("row")
    ).dropDuplicates([key_col])
    return deduped.join(retained_keys.toDF(key_col), key_col, "left_semi").select(
        "row.*"
    )
