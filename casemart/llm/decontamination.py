"""Detect benchmark contamination in a corpus, including items whose numbers, names and units were changed.

Documents and items are converted to templates (see `templates`) and joined on their window hashes.
The windows that a document and an item share at the same relative offset form a match. A match counts
only if its slots are consistent: each item value maps to the same replacement throughout, and distinct
names remain distinct. This rejects text that only shares the structure of a question.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    least,
    lit,
    min_by,
    size,
    struct,
)

from casemart.llm import arrays
from casemart.llm.frames import digest, document_key, filter_by_keys, workspace
from casemart.llm.tasks import Batches, map_batches, slice_batches
from casemart.llm.templates import Kind, Tokens, tokenize
from casemart.operators.joins import lookup
from casemart.sources.storage import stage

# Prefilter document windows before the join with a Bloom filter of 2 ** 21 64-bit words (16 MB for any benchmark).
_BLOOM_FILTER_BITS = 21
_SLOTS_TYPE = "array<struct<at: long, kind: byte, value: long>>"
_WINDOW_SCHEMA = f"key binary, tokens long, window long, at long, width long, reading long, slots {_SLOTS_TYPE}"
_WINDOWS_PER_BATCH = 65_536


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting a leaked benchmark item.

    Windows contain `window` tokens. A window with fewer than `least_words` words requires an exact
    match; to detect changed values, such spans also get wider windows containing that many words.
    Consistent matches must cover at least `least_tokens` of the item, the whole item if it is shorter,
    or every token covered by its masked windows. An item shorter than `window` forms a single window;
    items with fewer than `least_words` tokens are skipped as too generic. A match is consistent if the
    fraction of its slots that fit a single substitution is at least `consistency`.
    """

    window: int = 8
    least_words: int = 4
    least_tokens: int = 12
    consistency: float = 0.85


class _MaskingMode(IntEnum):
    """Which slots in a window are masked with placeholders: all, all except names, or none.

    `NAMES_KEPT` detects copies with altered casing, where names are indistinguishable from ordinary words.
    """

    TYPED = 0
    NAMES_KEPT = 1
    EXACT = 2


def _get_bloom_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and three-bit mask for each hash."""
    one, low_mask = np.uint64(1), np.uint64(63)
    bitmasks = (
        one << (hashes & low_mask)
        | one << (hashes >> np.uint64(6) & low_mask)
        | one << (hashes >> np.uint64(12) & low_mask)
    )
    return (hashes >> np.uint64(64 - _BLOOM_FILTER_BITS)).view(np.int64), bitmasks


def _hash_spans(
    values: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Hash each span of `values`. Spans may overlap and vary in width."""
    positional_values = values[arrays.concat_ranges(starts, widths)] ^ arrays.mix64(
        arrays.concat_ranges(np.zeros_like(widths), widths)
    )
    return np.add.reduceat(
        arrays.mix64(positional_values), arrays.lengths_to_offsets(widths)[:-1]
    )


def _generate_windows(
    tokens: Tokens, widths: Iterable[int], rule: LeakRule
) -> Iterator[tuple]:
    """Yield (hashes, start indices, widths, masking mode) for windows distinctive enough to match on.

    Windows of the given widths come first, followed by those widened to contain `rule.least_words` words.
    """
    masked_values = tokens.canonical()
    values_with_names = tokens.canonical(names=False)
    is_word = tokens.kinds == Kind.WORD
    is_name = tokens.kinds == Kind.NAME
    word_prefix_sums = arrays.lengths_to_offsets(is_word)
    name_prefix_sums = arrays.lengths_to_offsets(is_name)
    for width in widths:
        hashes, starts = arrays.hash_windows(masked_values, tokens.counts, width)
        word_counts, name_counts = (
            (sums[width:] - sums[:-width])[starts]
            for sums in (word_prefix_sums, name_prefix_sums)
        )
        window_widths = np.full(len(starts), width)
        has_enough_words = word_counts >= rule.least_words
        exact_only = word_counts + name_counts < rule.least_words
        yield hashes[has_enough_words], starts[has_enough_words], window_widths[
            has_enough_words
        ], _MaskingMode.TYPED
        hashes = arrays.hash_windows(values_with_names, tokens.counts, width)[0]
        match_on_names = ~exact_only & (name_counts > 0)
        yield hashes[match_on_names], starts[match_on_names], window_widths[
            match_on_names
        ], _MaskingMode.NAMES_KEPT
        yield _hash_spans(
            tokens.values, starts[exact_only], window_widths[exact_only]
        ), starts[exact_only], window_widths[exact_only], _MaskingMode.EXACT
    text_starts = arrays.lengths_to_offsets(tokens.counts)
    for mode, values, is_unmasked in (
        (_MaskingMode.TYPED, masked_values, is_word),
        (_MaskingMode.NAMES_KEPT, values_with_names, is_word | is_name),
    ):
        positions = np.flatnonzero(is_unmasked)
        ends = positions[max(rule.least_words - 1, 0) :] + 1
        wide_indices = np.flatnonzero(ends - positions[: len(ends)] > rule.window)
        wide_indices = wide_indices[
            ends[wide_indices]
            <= text_starts[
                np.searchsorted(text_starts, positions[wide_indices], "right")
            ]
        ]
        if mode == _MaskingMode.NAMES_KEPT:
            wide_indices = wide_indices[
                name_prefix_sums[ends[wide_indices]]
                > name_prefix_sums[positions[wide_indices]]
            ]
        starts, span_widths = (
            positions[wide_indices],
            ends[wide_indices] - positions[wide_indices],
        )
        yield _hash_spans(values, starts, span_widths), starts, span_widths, mode


def _build_window_rows(
    keys: pa.Array, tokens: Tokens, windows: tuple, selected_indices: np.ndarray
) -> Iterator[list]:
    """Yield the selected windows in batches: text key, token count, hash, position, width, masking mode and slots."""
    text_starts = arrays.lengths_to_offsets(tokens.counts)
    *columns, mode = windows
    for batch_start in range(0, len(selected_indices), _WINDOWS_PER_BATCH):
        hashes, starts, widths = (
            column[selected_indices[batch_start : batch_start + _WINDOWS_PER_BATCH]]
            for column in columns
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        token_indices = arrays.concat_ranges(starts, widths)
        is_slot = tokens.kinds[token_indices] != Kind.WORD
        row_indices = arrays.owners(widths)[is_slot]
        slot_indices = token_indices[is_slot]
        fields = [
            slot_indices - text_starts[text_indices[row_indices]],
            tokens.kinds[slot_indices],
            tokens.values[slot_indices].view(np.int64),
        ]
        offsets = arrays.lengths_to_offsets(
            np.bincount(row_indices, minlength=len(text_indices))
        )
        slots = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["at", "kind", "value"])
        )
        positions = starts - text_starts[text_indices]
        modes = np.full(len(text_indices), int(mode))
        yield keys.take(text_indices), tokens.counts[text_indices], hashes.view(
            np.int64
        ), positions, widths, modes, slots


def _extract_item_windows(batches: Batches, rule: LeakRule) -> Iterator[list]:
    for batch in slice_batches(batches):
        tokens = tokenize(batch.column("text"))
        item_widths = np.repeat(np.minimum(tokens.counts, rule.window), tokens.counts)
        for windows in _generate_windows(
            tokens, np.unique(item_widths[item_widths >= rule.least_words]), rule
        ):
            _, starts, widths, _ = windows
            selected_indices = np.flatnonzero(
                item_widths[starts] == np.minimum(widths, rule.window)
            )
            yield from _build_window_rows(
                batch.column("key"), tokens, windows, selected_indices
            )


def _compute_bloom_words(batches: Batches) -> Iterator[list]:
    for batch in batches:
        word_indices, bitmasks = _get_bloom_positions(
            batch.column("window").to_numpy().view(np.uint64)
        )
        yield word_indices, bitmasks.view(np.int64)


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    positions_df = map_batches(
        windows_df.select("window"), _compute_bloom_words, "word long, bits long"
    )
    merged = positions_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(1 << _BLOOM_FILTER_BITS, np.uint64)
    bloom_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return bloom_filter


def _extract_document_windows(
    batches: Batches, bloom: Broadcast, widths: list[int], rule: LeakRule
) -> Iterator[list]:
    has_bits_set = bloom.value != 0
    for batch in slice_batches(batches):
        tokens = tokenize(batch.column("text"))
        for windows in _generate_windows(tokens, widths, rule):
            hashes = windows[0]
            candidates = np.flatnonzero(
                has_bits_set[
                    (hashes >> np.uint64(64 - _BLOOM_FILTER_BITS)).view(np.int64)
                ]
            )
            word_indices, bitmasks = _get_bloom_positions(hashes[candidates])
            yield from _build_window_rows(
                batch.column("key"),
                tokens,
                windows,
                candidates[bloom.value[word_indices] & bitmasks == bitmasks],
            )


def _find_low_coverage_items(windows_df: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each `item_key` whose `reach` (tokens a copy with changed values can cover) is below `least_tokens`."""
    coverable_tokens = array_distinct(
        flatten(collect_set(expr("sequence(at, at + width - 1)")))
    ).alias("reach")
    per_mode_df = (
        windows_df.filter(col("reading") != int(_MaskingMode.EXACT))
        .groupBy("key", "reading")
        .agg(coverable_tokens)
    )
    most_masked_df = per_mode_df.groupBy(col("key").alias("item_key")).agg(
        min_by("reach", "reading").alias("reach")
    )
    return most_masked_df.filter(size("reach") < rule.least_tokens)


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return `item_id`, `coverage`, `first_token` and `changed_slots` per document `key` and leaked item."""
    items_df = benchmark_df.groupBy(digest("text").alias("key"), "text").agg(
        F.min("item_id").alias("item_id")
    )
    item_windows_df = stage(
        map_batches(
            items_df.select("key", "text"),
            partial(_extract_item_windows, rule=rule),
            _WINDOW_SCHEMA,
        )
    )
    bloom = docs_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df)
    )
    widths = [
        row.width
        for row in item_windows_df.select("width")
        .filter(col("width") <= rule.window)
        .distinct()
        .collect()
    ]
    keyed_docs_df = docs_df.select(document_key().alias("key"), "text")
    doc_windows_df = map_batches(
        keyed_docs_df,
        partial(_extract_document_windows, bloom=bloom, widths=widths, rule=rule),
        _WINDOW_SCHEMA,
    )

    item_lookup_df = item_windows_df.select(
        "window",
        *(col(name).alias(f"item_{name}") for name in ("key", "tokens", "at", "slots")),
    )
    shared_windows_df = lookup(doc_windows_df, item_lookup_df, "window", "inner")
    substitutions = """filter(
        transform(item_slots, slot -> struct(
            slot.at as at, slot.kind as kind, slot.value as old,
            get(filter(slots, found -> found.at - at = slot.at - item_at), 0).value as new)),
        slot -> slot.new is not null)"""
    matches_df = shared_windows_df.groupBy(
        "key", "item_key", "item_tokens", (col("at") - col("item_at")).alias("shift")
    ).agg(
        array_distinct(
            flatten(collect_set(expr("sequence(item_at, item_at + width - 1)")))
        ).alias("covered"),
        array_distinct(flatten(collect_set(expr(substitutions)))).alias("slots"),
        F.min("at").alias("first_token"),
    )

    def count_distinct_sql(value: str, slots: str = "slots") -> str:
        return f"size(array_distinct(transform({slots}, slot -> {value})))"

    value_pair = "array(slot.old, slot.new)"
    name_slots = f"filter(slots, slot -> slot.kind = {Kind.NAME:d})"
    value_conflicts = (
        f"{count_distinct_sql(value_pair)} - {count_distinct_sql('slot.old')}"
    )
    name_collisions = f"{count_distinct_sql(value_pair, name_slots)} - {count_distinct_sql('slot.new', name_slots)}"
    consistent_df = matches_df.filter(
        expr(f"{value_conflicts} + {name_collisions}")
        <= size("slots") * (1 - rule.consistency)
    )
    per_item_df = consistent_df.groupBy("key", "item_key", "item_tokens").agg(
        array_distinct(flatten(collect_set("covered"))).alias("covered"),
        F.min("first_token").alias("first_token"),
        F.max(expr("size(filter(slots, slot -> slot.old != slot.new))")).alias(
            "changed_slots"
        ),
    )
    meets_min_coverage = size("covered") >= least("item_tokens", lit(rule.least_tokens))
    covers_all_reachable = array_size(array_except("reach", "covered")) == 0
    leaks_df = lookup(
        per_item_df, _find_low_coverage_items(item_windows_df, rule), "item_key"
    ).filter(meets_min_coverage | covers_all_reachable)
    return lookup(
        leaks_df, items_df.select(col("key").alias("item_key"), "item_id"), "item_key"
    ).select(
        "key",
        "item_id",
        (size("covered") / col("item_tokens")).alias("coverage"),
        "first_token",
        "changed_slots",
    )


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Check each row against `benchmark_df` (`item_id`, `text`) and return `doc_id`, `contaminated` and `n_items`.

    The result also describes the item with the highest coverage, with ties broken by the smallest id:
    `item_id`, `coverage` (0 to 1), `first_token` in the document and `changed_slots`. These columns are
    null for uncontaminated documents.

    Texts may be of any length. Null or blank documents and items never match. Items are deduplicated
    by text, keeping the smallest id. Duplicate input rows each produce a result, and ids may be null.
    An empty benchmark flags no rows. Extra columns are ignored.
    """
    detail_cols = ("item_id", "coverage", "first_token", "changed_slots")
    best_match = F.min(struct(-col("coverage"), *detail_cols)).alias("best")
    with workspace(docs_df.sparkSession):
        leak_summary_df = stage(
            _find_leaks(docs_df, benchmark_df, rule)
            .groupBy("key")
            .agg(count("*").alias("n"), best_match),
            keep=True,
        )
    return lookup(
        docs_df.select("doc_id", document_key().alias("key")), leak_summary_df, "key"
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce("n", lit(0)).alias("n_items"),
        *(f"best.{name}" for name in detail_cols),
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag and return the rest unchanged."""
    with workspace(docs_df.sparkSession):
        return filter_by_keys(
            docs_df,
            document_key(),
            _find_leaks(docs_df, benchmark_df, rule).select("key").distinct(),
            "left_anti",
        )
