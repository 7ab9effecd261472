"""Mix sources to target weights, using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis ("Weighted random sampling with a reservoir", 2006): each
document's key is an exponential variate divided by its quality weight, and the smallest keys are selected
first. The variates are derived from hashes, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from casemart.llm.frames import (
    digest,
    document_key,
    with_prefix_sums,
    temp_column_name,
    workspace,
)
from casemart.operators.joins import lookup
from casemart.operators.rows import with_column_evaluated_once
from casemart.sources.storage import stage

# A mapping keyed by source name, or a sequence cycled over the sources in code point order, nulls last.
SourceWeights = Mapping[str | None, int] | Sequence[int]

_WORD = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-6
# By Heaps' law, natural text of n words has roughly n ** _HEAPS_EXPONENT distinct words or more.
_HEAPS_EXPONENT = 0.9


def _source_key() -> Column:
    """Return a non-null string key that preserves the sort order of `source`, with nulls last."""
    return coalesce(concat(lit("0"), col("source")), lit("1"))


def _row_key() -> Column:
    return digest(concat(document_key(), _source_key().cast("binary")))


def _compute_sampling_stats(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each row's word count (`size`), `quality` and `sampling_key`."""
    input_quality = lit(None) if quality is None else quality
    rows = docs.select(
        "doc_id", "source", "text", input_quality.cast("double").alias("quality")
    )
    rows = with_column_evaluated_once(
        rows, "words", regexp_extract_all(concat_ws("", "text"), lit(_WORD), 0)
    )
    word_count = F.size("words").cast("long")
    lexical_diversity = least(
        F.size(array_distinct("words"))
        / F.pow(greatest(word_count, lit(1)), _HEAPS_EXPONENT),
        lit(1),
    )
    weight = greatest(
        lexical_diversity if quality is None else nanvl("quality", lit(0.0)),
        lit(_MIN_QUALITY),
    )
    rows = rows.select(
        "doc_id",
        "source",
        _source_key().alias("source_key"),
        _row_key().alias("row_key"),
        word_count.alias("size"),
        weight.alias("quality"),
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "row_key"), 12) + 0.5) / 2**52
    return rows.withColumn("sampling_key", -log(uniform) / col("quality"))


def _compute_source_stats(doc_stats: DataFrame, weights: SourceWeights) -> DataFrame:
    """Compute each source's `source_size`, `weight` and `source_start` (the total words in preceding sources)."""
    sizes = doc_stats.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = with_prefix_sums(
        sizes, ["source_key"], {"source_no": lit(1), "source_start": col("source_size")}
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0))
    else:
        weight = lit(list(weights))[(col("source_no") % len(weights)).cast("int")]
    return sources.select(
        "source_key", "source_size", "source_start", weight.cast("long").alias("weight")
    )


def _solve_words_per_weight(sources: DataFrame, budget: int, max_epochs: int) -> float:
    """Solve for the water-filling level at which the targets, each min(weight * level, cap), sum to the budget.

    Sources reach their caps in order of size-to-weight ratio. Capping the first k and distributing the
    remaining budget over the rest gives a candidate level for each k; the solution is the maximum.
    """
    active_sources = sources.filter(col("weight") > 0)
    sort_keys = [col("source_size") / col("weight"), "source_key"]
    cumulative = with_prefix_sums(
        active_sources,
        sort_keys,
        {"capped": col("source_size") * max_epochs, "spent": col("weight")},
    )
    remaining_weight = active_sources.agg(F.sum("weight")).scalar() - col("spent")
    levels = cumulative.select(
        ((budget - col("capped")) / remaining_weight).alias("level")
    )
    return levels.agg(F.max("level")).first()[0] or 0.0


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: int | None = None,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of `budget` words (default: the corpus word count).

    The budget is split across sources by their integer `weights`; sources missing from a mapping get
    nothing. Each target is capped at `max_epochs` times the source size, and the excess is redistributed.
    Each source contributes as many full epochs as fit its target. The remainder is filled with whole
    documents in sampling order, so the total is within half a document of the target. `quality`
    defaults to the text's lexical diversity; null, NaN and non-positive values are treated as 1e-6.

    Returns one row per input row: `doc_id`, `size`, `source_size`, `target`, `taken` (words), `copies`,
    `source`, `quality` and `row_key`. Null is treated as its own source, and `doc_id` may be null.
    Null or blank text has size 0 and is included only in full epochs. Duplicate rows count separately;
    their keys tie, so they are selected consecutively. Empty input returns no rows.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        isinstance(weight, int) and weight >= 0 for weight in weight_values
    ):
        raise ValueError("Weights must be whole numbers, zero or more.")
    with workspace(docs.sparkSession):
        doc_stats = stage(_compute_sampling_stats(docs, quality, seed))
        sources = stage(_compute_source_stats(doc_stats, weights))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        words_per_weight = _solve_words_per_weight(sources, budget, max_epochs)
        source_size = col("source_size")
        size = col("size")
        targets = sources.withColumn(
            "target",
            least(col("weight") * words_per_weight, source_size * float(max_epochs)),
        )

        ordered = with_prefix_sums(
            doc_stats, ["source_key", "sampling_key", "row_key"], {"words_before": size}
        )
        epochs = floor(col("target") / greatest(source_size, lit(1)))
        midpoint = col("words_before") - col("source_start") + size / 2
        copies = epochs + (
            (size > 0) & (midpoint < col("target") - epochs * source_size)
        ).cast("long")
        plan = lookup(ordered, targets, "source_key").withColumns(
            {"copies": copies, "taken": copies * size}
        )
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "source",
            "quality",
            "row_key",
        )
        return stage(plan.select(*columns), keep=True)


def mix_sources(docs: DataFrame, weights: SourceWeights, **options) -> DataFrame:
    """Build the mixed dataset by repeating each row, with all its columns, as many times as `plan_mix` specifies.

    Rows with the same `doc_id`, `source` and `text` are treated as one document; one of them supplies all copies.
    """
    join_key = temp_column_name(docs)
    copies_col = f"{join_key}_copies"
    selected = plan_mix(docs, weights, **options).filter(col("copies") > 0)
    copy_counts = selected.groupBy(col("row_key").alias(join_key)).agg(
        F.sum("copies").alias(copies_col)
    )
    unique_docs = docs.select(
        _row_key().alias(join_key), struct("*").alias("row")
    ).dropDuplicates([join_key])
    repeated = unique_docs.join(copy_counts, join_key).select(
        "row", explode(sequence(lit(1), col(copies_col)))
    )
    return repeated.select("row.*")
