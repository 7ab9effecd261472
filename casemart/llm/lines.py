"""Exact and near-duplicate line deduplication across a corpus, using only the DataFrame API.

Each line is normalised to lower-case words, without numbers. Two lines are linked if they meet a word-level
edit similarity threshold and their SimHashes (Charikar, 2002) are within a maximum Hamming distance.
Every such pair is found. An edit changes only the few word n-grams that overlap it, so count filtering on
shared n-grams generates most candidates (Gravano et al., 2001). Lines dominated by common n-grams use
prefix filtering instead: similar lines share one of their rarest n-grams (Chaudhuri, Ganti and Kaushik, 2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    lower,
    lpad,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from casemart.llm.frames import temp_column_name, workspace
from casemart.operators.graph import connected_components
from casemart.operators.joins import broadcast_stored_if_small, lookup
from casemart.operators.rows import with_column_evaluated_once
from casemart.session import setting
from casemart.sources.storage import stage

# Words separated by single spaces are already normalised, so they are captured in one match.
_PHRASE = r"\p{IsAlphabetic}+(?: \p{IsAlphabetic}+)*+"
# The lowest bit of each 16-bit lane of a 64-bit integer, so one sum counts the votes for four bits.
_LANE_MASK = 0x0001_0001_0001_0001
_MAJORITY_BIT = 14
_WORDS_PER_CHUNK = 15
# Corpus n-grams are shuffled and sorted in arrays. This is the number of bytes of text per array.
_ARRAY_BYTES = 6 << 20
# N-grams above this count are salted across all arrays. They are detected by sampling one line per _SAMPLE_BYTES.
_FREQUENT_COUNT, _SAMPLE_BYTES = 250_000, 1 << 17
# Maximum staged input for each task that builds the n-gram arrays.
_TASK_LINES, _TASK_BYTES = 50_000, 8 << 20
_LINE_WRITE_OPTIONS = {
    "maxRecordsPerFile": _TASK_LINES,
    "parquet.block.size": _TASK_BYTES,
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
}
# Window size: each array entry is paired with this many following entries. It overflows if more than that match.
_NEIGHBOURS = 4
# N-grams are tagged with a log-scale bin of their line's size. The last bin holds all longer lines.
_STEPS_PER_DOUBLING, _STEP_BITS = 12, 7
# The low bits of `monotonically_increasing_id`, which hold the row number within a partition.
_ROW_BITS = 33
# N-gram widths, in words, for candidate screening and for bucketing. They affect performance, not results.
_SCREEN_WIDTH, _BUCKET_WIDTH = 4, 3
# Buckets with more outliers than this are compared in blocks of about this many lines or words. Results are unaffected.
_FEW_STRAYS = 4
_BLOCK_LINES = 256
_BLOCK_WORDS = 16_384
_MEMBER_COLUMNS = ("variant", "group", "home", "is_stray", "size", "simhash")
# Number of earlier buckets tracked per bucket member, which avoids most redundant comparisons.
_EARLIER_BUCKETS = 6
# Lines are first compared in segments of this many words. The segment size doubles for long lines.
_PIECE_WORDS, _LONG_WORDS = 16, 128


@dataclass(frozen=True, kw_only=True)
class LineMatching:
    """Thresholds for treating two lines as duplicates.

    The SimHash has `hash_bits` bits, a multiple of 64. Edit similarity is 1 minus the edit distance divided
    by the length of the longer line. If `max_hamming` equals `hash_bits`, only edit similarity applies.
    """

    hash_bits: int = 192
    max_hamming: int = 48
    similarity_percent: int = 80

    def __post_init__(self) -> None:
        if self.hash_bits % 64 or not 0 < self.similarity_percent <= 100:
            raise ValueError(
                "hash_bits must be a multiple of 64, and similarity_percent from 1 to 100."
            )


def normalize_line(line: Column) -> Column:
    """Lower-case the line and join its alphabetic tokens with single spaces, dropping numbers and punctuation."""
    return array_join(regexp_extract_all(lower(line), lit(_PHRASE), 0), " ")


@contextmanager
def _workspace(spark: SparkSession) -> Iterator[None]:
    """Open a `workspace` that uses shuffled hash joins, avoiding a sort, when all partitions of one side are small."""
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with workspace(spark), setting(
        spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", threshold
    ):
        yield


def _hash_columns(*columns: Column) -> list[Column]:
    """Return two non-null 64-bit hashes to use as a shuffle key. Much cheaper than a cryptographic digest."""
    return [xxhash64(lit(seed), *columns) for seed in range(2)]


def _fingerprint(*columns: Column) -> Column:
    """Concatenate the hashes from `_hash_columns` into one binary value."""
    return unhex(
        concat(
            *(lpad(F.hex(hash_col), 16, "0") for hash_col in _hash_columns(*columns))
        )
    )


def _document_fingerprint() -> Column:
    """Return a fingerprint that identifies a document by its `doc_id` and `text`."""
    return _fingerprint(concat_ws("", col("doc_id").cast("string")), col("text"))


def _count_bits(operands: Sequence[str]) -> list[str]:
    """Return SQL counting the set bits at all 64 positions of 2 ** n - 1 operands, as bit planes, lowest first."""
    pending, carries = list(operands), []
    while len(pending) > 1:
        x, y, z, *pending = pending
        pending.append(f"({x} ^ {y} ^ {z})")
        carries.append(f"(({x} & {y}) | (({x} ^ {y}) & {z}))")
    return pending + (_count_bits(carries) if carries else [])


def _count_bit_votes(words: DataFrame, parts: range) -> DataFrame:
    """Return one row per chunk of words in `line`, with its vote counts as the bit planes `count<part>_<power>`."""
    offsets = range(_WORDS_PER_CHUNK)
    chunks = words.withColumn(
        "no", explode(sequence(lit(0), col("voters") - 1, lit(len(offsets))))
    )
    hashes = {
        f"word{offset}": expr(f"xxhash64(get(line, no + {offset}))")
        for offset in offsets
    }
    votes = {
        f"vote{part}_{offset}": expr(
            f"if(no + {offset} < voters, xxhash64({part}, word{offset}), 0L)"
        )
        for part in parts
        for offset in offsets
    }
    counts = {
        f"count{part}_{power}": expr(plane)
        for part in parts
        for power, plane in enumerate(
            _count_bits([f"vote{part}_{offset}" for offset in offsets])
        )
    }
    return chunks.withColumns(hashes).withColumns(votes).withColumns(counts)


def _majority_vote_sql(part: int, shift: int) -> str:
    """Return a SQL aggregate over a line's chunks for four bits of a SimHash part: `shift` and every 16th after it."""
    powers = range(_WORDS_PER_CHUNK.bit_length())
    planes = (
        f"shiftleft(shiftright(count{part}_{power}, {shift}) & {_LANE_MASK}L, {power})"
        for power in powers
    )
    # Each lane starts just below its majority bit, minus half a vote per word, so this works for any line length.
    bias = f"({(1 << _MAJORITY_BIT) - 1} - shiftright(voters, 1)) * {_LANE_MASK}L"
    majority_bits = (
        f"(sum({' | '.join(planes)}) + {bias}) & {_LANE_MASK << _MAJORITY_BIT}L"
    )
    return f"shift{'left' if shift > _MAJORITY_BIT else 'right'}({majority_bits}, {abs(shift - _MAJORITY_BIT)})"


def compute_simhashes(variants: DataFrame, bits: int) -> DataFrame:
    """Replace each row's normalised `line` with the `simhash` of its distinct words, in 64-bit parts.

    A bit is set if it is set in more than half of the word hashes. The other columns must uniquely
    identify each row. Votes are counted in chunks, which is several times faster than word by word.
    """
    key_columns = [name for name in variants.columns if name != "line"]
    parts = range(bits // 64)
    words = with_column_evaluated_once(
        variants, "line", array_distinct(split("line", " "))
    )
    words = words.withColumn("voters", coalesce(array_size("line"), lit(0)))
    # The sums must wrap on overflow. An expression retains the ANSI mode it was built with.
    with setting(variants.sparkSession, "spark.sql.ansi.enabled", "false"):
        simhash = array(
            *(
                expr(" | ".join(_majority_vote_sql(part, shift) for shift in range(16)))
                for part in parts
            )
        )
        return (
            _count_bit_votes(words, parts)
            .groupBy(*key_columns, "voters")
            .agg(simhash.alias("simhash"))
            .drop("voters")
        )


def _choose_ngram_width(matching: LineMatching, max_width: int) -> int:
    """Return the largest n-gram width, up to `max_width`, at which the allowed edits leave some n-gram intact."""
    return min(max_width, 99 // max(100 - matching.similarity_percent, 1))


def _max_missing_ngrams(matching: LineMatching, max_width: int) -> Column:
    """Return the maximum number of n-grams of a `size`-word line that a similar line, shorter or longer, can lack."""
    return expr(
        f"bigint(size) * {_choose_ngram_width(matching, max_width) * (100 - matching.similarity_percent)} div 100"
    )


def _filter_by_ids(
    lines: DataFrame, id_col: str, ids: DataFrame, *, among: bool = True
) -> DataFrame:
    """Semi-join `lines` to the single-column `ids` on `id_col`, or anti-join if `among` is false.

    IDs are consecutive within a partition, so they are joined as bitmap pages of 64 x 64 bits.
    Up to about 200 million lines, these can be broadcast, which avoids shuffling the lines.
    """
    paged_ids = (
        ids.toDF("id").withColumn("page", shiftright("id", 12)).repartition("page")
    )
    bitmaps = paged_ids.groupBy("page", expr("shiftright(id, 6) & 63 AS no"))
    bitmaps = bitmaps.agg(expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    pages = bitmaps.groupBy("page").agg(
        map_from_entries(collect_list(struct("no", "bits"))).alias("bits")
    )
    pages = pages.selectExpr(
        "page", "transform(sequence(0L, 63L), no -> coalesce(bits[no], 0L)) AS bits"
    )
    is_set = expr(
        f"getbit(bits[int(shiftright({id_col}, 6) & 63)], int({id_col} & 63)) <=> 1"
    )
    joined = lookup(
        lines.withColumn("page", shiftright(id_col, 12)),
        broadcast_stored_if_small(stage(pages)),
        "page",
    )
    return joined.filter(is_set if among else ~is_set).drop("page", "bits")


def _split_into_words(variants: DataFrame) -> DataFrame:
    return with_column_evaluated_once(variants, "line", split("line", " "))


def _explode_ngrams(
    variants: DataFrame, matching: LineMatching, max_width: int, extra: int = 0
) -> DataFrame:
    """Return one row per position in the array `line`, plus `extra` trailing ones, with the n-gram hash as `bucket`."""
    width = _choose_ngram_width(matching, max_width)
    positions = variants.withColumn(
        "no", explode(sequence(lit(0), array_size("line") + (extra - 1)))
    )
    ngram = (
        coalesce(get("line", col("no") + (offset - width // 2)), lit(""))
        for offset in range(width)
    )
    return positions.withColumn("bucket", xxhash64(*ngram)).drop("line", "no")


def _find_frequent_ngrams(variants: DataFrame, matching: LineMatching) -> DataFrame:
    """Estimate from a sample which `bucket` values are frequent enough to cause skew. Affects performance only."""
    weight = greatest(_SAMPLE_BYTES / col("bytes"), lit(1))
    sample = variants.filter("sample IS NOT NULL").select(
        col("sample").alias("line"), weight.alias("weight")
    )
    buckets = _explode_ngrams(
        _split_into_words(sample), matching, _SCREEN_WIDTH, extra=1
    ).groupBy("bucket")
    return buckets.agg((F.sum("weight") > _FREQUENT_COUNT).alias("is_frequent")).filter(
        "is_frequent"
    )


def _build_sorted_ngrams(
    variants: DataFrame, matching: LineMatching, id_bits: int, arrays: int
) -> DataFrame:
    """Hash-partition all n-grams (word count + 1 per line) into sorted `entries` arrays, co-locating equal ones.

    From high bits to low, an entry packs the n-gram hash, the line's size bin and the variant ID
    (`id_bits` wide). Entries for the same n-gram in lines of similar size therefore sort together.
    Very frequent n-grams are instead salted across the arrays and flagged as overflowing with a hash of 0.
    """
    words = _split_into_words(variants)
    size = array_size("line").cast("long")
    # Skip lines too short to be similar to any other, even to the same line with one extra word.
    words = words.filter((size + 1) * (100 - matching.similarity_percent) >= 100)
    size_bin = least(
        floor(log2(size) * _STEPS_PER_DOUBLING), lit((1 << _STEP_BITS) - 1)
    )
    tagged = with_column_evaluated_once(
        words, "tag", shiftleft(size_bin, id_bits).bitwiseOR(col("variant"))
    )
    frequent = broadcast_stored_if_small(
        stage(_find_frequent_ngrams(variants, matching))
    )
    ngrams = lookup(
        _explode_ngrams(tagged, matching, _SCREEN_WIDTH, extra=1), frequent, "bucket"
    )
    entries = ngrams.selectExpr(
        f"pmod(if(is_frequent, xxhash64(bucket, tag), bucket), {arrays}) AS array",
        f"if(is_frequent, 0L, bucket & {-1 << (id_bits + _STEP_BITS)}L) | tag AS entry",
    )
    return (
        entries.groupBy("array")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .drop("array")
    )


def _matches(arrays: DataFrame, matching: LineMatching, id_bits: int) -> DataFrame:
    """Return a (`source`, `target`) row per pair of matching entries, plus a self-pair per overflowing entry.

    A matching pair is omitted only if both entries overflow the window, so output is linear in the entry count.
    Each line is encoded as its size bin and variant ID, and `source` is the larger of the two encoded lines.
    """
    # The extra 0.1 allows for rounding error.
    max_bin_gap = math.ceil(
        math.log2(100.1 / matching.similarity_percent) * _STEPS_PER_DOUBLING
    )

    def entries_match(low_pos: str, high_pos: str) -> str:
        low, high = (
            f"shiftright(get(entries, {pos}), {id_bits})" for pos in (low_pos, high_pos)
        )
        return f"coalesce({high} - {low} <= {max_bin_gap}, false)"

    def has_match_at(pos: str, distance: int) -> str:
        return f"({entries_match(f'{pos} - {distance}', pos)} OR {entries_match(pos, f'{pos} + {distance}')})"

    def is_frequent(pos: str) -> str:
        return f"shiftright(get(entries, {pos}), {id_bits + _STEP_BITS}) = 0"

    left, right = (
        f"(get(entries, {pos}) & {(1 << (id_bits + _STEP_BITS)) - 1}L)"
        for pos in ("one", "other")
    )
    left_overflows, right_overflows = (
        f"({is_frequent(pos)} OR {has_match_at(pos, _NEIGHBOURS + 1)})"
        for pos in ("one", "other")
    )
    is_pair = f"{entries_match('one', 'other')} AND NOT ({left_overflows} AND {right_overflows}) AND {left} != {right}"
    exploded = arrays.selectExpr("entries", "posexplode(entries) AS (one, entry)")
    shared = exploded.filter(f"{is_frequent('one')} OR {has_match_at('one', 1)}")
    candidates = shared.withColumn("ahead", explode(lit(list(range(_NEIGHBOURS + 1)))))
    matched = candidates.withColumn("other", col("one") + col("ahead")).filter(
        f"if(ahead = 0, {left_overflows}, {is_pair})"
    )
    return matched.selectExpr(
        f"greatest({left}, {right}) AS source", f"least({left}, {right}) AS target"
    )


def _filter_by_match_count(
    matches: DataFrame, matching: LineMatching, id_bits: int
) -> DataFrame:
    """Return distinct variant pairs that pass the count filter, counting overflowing n-grams of `source` as shared."""
    counts = matches.repartition("source").groupBy("source", "target").count()
    overflow_count = F.sum(expr("if(source = target, count, 0)")).over(
        Window.partitionBy("source")
    )
    min_size = ceil(
        F.pow(2, shiftright("source", id_bits) / _STEPS_PER_DOUBLING) - 1e-6
    )
    min_shared = col("size") + 1 - _max_missing_ngrams(matching, _SCREEN_WIDTH)
    counts = counts.withColumns({"crowded": overflow_count, "size": min_size})
    candidates = counts.filter(
        expr("crowded + if(source = target, 0, count)") >= min_shared
    )
    return candidates.select(
        *(
            col(name).bitwiseAND((1 << id_bits) - 1).alias(name)
            for name in matches.columns
        )
    )


def _resize_row_bits(id_col: str, before: int, after: int) -> Column:
    """Repack a (partition number, row number) ID, changing the row field from `before` to `after` bits."""
    return shiftleft(shiftright(id_col, before), after) + col(id_col).bitwiseAND(
        (1 << before) - 1
    )


def _find_candidate_pairs(variants: DataFrame, matching: LineMatching) -> DataFrame:
    """Return variant pairs (`source`, `target`). Any two similar lines are either paired or both have a self-pair.

    Shuffling arrays is much cheaper than shuffling one row per n-gram. Arrays cannot spill while
    they are being built, so tasks on both sides of the shuffle are kept small.
    """
    row_index = col("variant").bitwiseAND((1 << _ROW_BITS) - 1)
    stats = variants.agg(F.sum("bytes"), F.max("variant"), F.max(row_index)).first()
    text_bytes, max_id, max_row_index = (value or 1 for value in stats)
    row_bits = max_row_index.bit_length()
    id_bits = row_bits + (max_id >> _ROW_BITS).bit_length()
    num_arrays = math.ceil(text_bytes / _ARRAY_BYTES)

    repacked = variants.withColumn(
        "variant", _resize_row_bits("variant", _ROW_BITS, row_bits)
    )
    matches = _matches(
        _build_sorted_ngrams(repacked, matching, id_bits, num_arrays), matching, id_bits
    )
    pairs = _filter_by_match_count(matches, matching, id_bits)
    settings = {
        "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
        "spark.sql.files.openCostInBytes": _TASK_BYTES // 4,
        "spark.sql.shuffle.partitions": num_arrays,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": num_arrays + 1,
        # Without whole-stage codegen, each array would be copied once per entry.
        "spark.sql.codegen.wholeStage": "true",
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(setting(variants.sparkSession, name, str(value)))
        return stage(
            pairs.withColumns(
                {
                    id_col: _resize_row_bits(id_col, row_bits, _ROW_BITS)
                    for id_col in pairs.columns
                }
            )
        )


def _shared_buckets(variants: DataFrame, matching: LineMatching) -> DataFrame:
    """Return (`variant`, `size`, `bucket`) rows such that any two similar lines share a bucket.

    Prefix filtering assigns a line to the buckets of its rarest n-grams, one more than the allowed edits
    can change. Both lines therefore select their rarest intact n-gram, while few select boilerplate phrases.
    N-grams unique to one line rank as the rarest but need no bucket.
    """

    def extract_ngrams(lines: DataFrame) -> DataFrame:
        return _explode_ngrams(_split_into_words(lines), matching, _BUCKET_WIDTH)

    is_shared = (F.min("variant") < F.max("variant")).alias("is_shared")
    corpus_counts = (
        extract_ngrams(variants)
        .groupBy("bucket")
        .agg(count("*").alias("count"), is_shared)
    )
    line_counts = (
        extract_ngrams(variants.repartition("variant"))
        .groupBy("variant", "size", "bucket")
        .agg(count("*").alias("times"))
    )
    shared = lookup(
        line_counts,
        corpus_counts.filter("is_shared").drop("is_shared"),
        "bucket",
        "inner",
    )
    by_frequency = Window.partitionBy("variant").orderBy(desc("count"), "bucket")
    ranked = shared.withColumn(
        "rank",
        F.sum("times").over(by_frequency.rowsBetween(Window.unboundedPreceding, 0)),
    )
    rarest = ranked.filter(
        col("size") - col("rank") <= _max_missing_ngrams(matching, _BUCKET_WIDTH)
    )
    return rarest.select("variant", "size", "bucket")


def _encode_words_as_chars(line: Column) -> Column:
    """Hash each word to one of about a million characters, so that `levenshtein` counts word-level edits."""

    def encode_word(word: Column) -> Column:
        """Encode a 20-bit hash as a hex surrogate pair. The multiplication duplicates the hash at a 26-bit offset."""
        duplicated = xxhash64(word).bitwiseAND(0xFFFFF) * (1 + (1 << 26))
        return F.hex(
            shiftright(duplicated, 10).bitwiseAND(0x03FF_03FF).bitwiseOR(0xD800_DC00)
        )

    return decode(
        unhex(array_join(transform(split(line, " "), encode_word), "")), "UTF-16BE"
    )


def _max_edits_sql(left: str, right: str, matching: LineMatching) -> str:
    return f"int(bigint(greatest({left}.size, {right}.size)) * {100 - matching.similarity_percent} div 100)"


def _simhash_match_sql(left: str, right: str, matching: LineMatching) -> str:
    """Return a SQL predicate checking two structs against the `size` difference and `simhash` distance limits."""
    parts = range(matching.hash_bits // 64)
    distance = " + ".join(
        f"bit_count({left}.simhash[{part}] ^ {right}.simhash[{part}])" for part in parts
    )
    max_edits = _max_edits_sql(left, right, matching)
    return f"abs({left}.size - {right}.size) <= {max_edits} AND {distance} <= {matching.max_hamming}"


def _edit_similarity_match_sql(left: str, right: str, matching: LineMatching) -> str:
    """Return a SQL predicate checking that the `words` of two structs meet the edit similarity threshold.

    The sum of per-segment edit distances is an upper bound on the full distance. When that bound
    is within the limit, the quadratic-time full comparison is skipped.
    """
    max_edits = _max_edits_sql(left, right, matching)
    segment_size = (
        f"if({left}.size > {_LONG_WORDS}, {2 * _PIECE_WORDS}, {_PIECE_WORDS})"
    )
    left_seg, right_seg = (
        f"substring({side}.words, start, {segment_size})" for side in (left, right)
    )
    starts = f"sequence(1, greatest({left}.size, {right}.size), {segment_size})"
    upper_bound = f"aggregate({starts}, 0, (edits, start) -> edits + if({left_seg} = {right_seg}, 0, levenshtein({left_seg}, {right_seg})))"
    full_check = f"levenshtein({left}.words, {right}.words, {max_edits}) >= 0"
    return f"({left}.size > {3 * _PIECE_WORDS} AND {upper_bound} <= {max_edits} OR {full_check})"


def _verified(
    pairs: DataFrame, profiles: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the distinct variant pairs (`source`, `target`) that pass the SimHash and edit similarity checks."""
    pairs = pairs.filter(col("source") != col("target")).distinct()
    for join_key, struct_name in (("source", "one"), ("target", "other")):
        profile_structs = profiles.select(
            "variant", struct("size", "simhash", "words")
        ).toDF(join_key, struct_name)
        pairs = lookup(pairs, profile_structs, join_key, "inner")
    is_match = f"{_simhash_match_sql('one', 'other', matching)} AND {_edit_similarity_match_sql('one', 'other', matching)}"
    return (
        with_column_evaluated_once(pairs, "linked", expr(is_match))
        .filter("linked")
        .drop("one", "other", "linked")
    )


def _with_group(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add `group`: the connected component of the node in `node_col`, or the node itself if it has no edges."""
    joined = lookup(rows, components.toDF(node_col, "component"), node_col)
    return joined.withColumn("group", coalesce("component", node_col)).drop("component")


def _find_unresolved_members(grouped: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return members of buckets that may have undiscovered edges, with outlier flag `is_stray` and count `strays`.

    Two members need no comparison if they share a `group`, or if they share a `home` (a line's largest
    bucket) other than the current bucket. Outliers are the members outside the largest such subset, so
    lines that share a passage are compared in one of its buckets rather than in all of them.
    Outliers span `rows` blocks and all members span `columns`. `earlier` lists the line's next larger buckets.
    """
    cost = greatest("size", lit(_BLOCK_WORDS // _BLOCK_LINES))
    spans_groups = (F.min("group") < F.max("group")).alias("mixed")
    bucket_stats = grouped.groupBy("bucket").agg(
        count("*").alias("crowd"), F.sum(cost).alias("load"), spans_groups
    )
    members = lookup(
        grouped.drop("size"),
        bucket_stats.filter("mixed").drop("mixed"),
        "bucket",
        "inner",
    )
    by_bucket_size = Window.partitionBy("variant").orderBy(
        desc("crowd"), desc("bucket")
    )
    largest_bucket = first("bucket").over(
        by_bucket_size.rowsBetween(Window.unboundedPreceding, 0)
    )
    earlier_buckets = array(
        *(
            lag("bucket", offset + 1).over(by_bucket_size)
            for offset in range(_EARLIER_BUCKETS)
        )
    )
    members = stage(
        members.withColumns({"home": largest_bucket, "earlier": earlier_buckets}).join(
            profiles.drop("words"), "variant"
        )
    )

    def subset_key(column: str) -> Column:
        return struct(lit(column == "group").alias("is_group"), col(column).alias("id"))

    subsets = members.select(
        "*", inline(array(subset_key("group"), subset_key("home")))
    ).filter("is_group OR home != bucket")
    subset_stats = subsets.groupBy("bucket", "crowd", "load", "is_group", "id").agg(
        (col("crowd") - count("*")).alias("strays"),
        ceil((col("load") - F.sum(cost)) / _BLOCK_WORDS).alias("rows"),
        ceil(F.sum(cost) / _BLOCK_WORDS).alias("blocks"),
    )
    summary = struct(
        "strays",
        struct("is_group", "id").alias("party"),
        "rows",
        expr("rows + blocks AS columns"),
    )
    largest_subsets = subset_stats.groupBy("bucket").agg(
        F.min(summary).alias("largest")
    )
    unresolved = lookup(
        members,
        largest_subsets.select("bucket", "largest.*").filter("strays > 0"),
        "bucket",
        "inner",
    )
    is_outlier = (col("party") != subset_key("group")) & (
        col("party") != subset_key("home")
    )
    return unresolved.withColumn("is_stray", is_outlier).drop("party", "crowd", "load")


def _candidate_pair_sql(matching: LineMatching) -> str:
    """Return a SQL predicate checking whether outlier `one` and member `other` of a `bucket` may form a new edge."""
    return f"""{_simhash_match_sql("one", "other", matching)} AND one.group != other.group
        AND (one.home != other.home OR one.home = bucket)"""


def _find_cross_group_edges(
    members: DataFrame, profiles: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return cross-group edges (`source`, `target`) from buckets with few outliers, where join fan-out is low."""
    member = struct(*_MEMBER_COLUMNS)
    outliers = members.filter("is_stray").select("bucket", member.alias("one"))
    joined = lookup(
        members.select("bucket", member.alias("other")), outliers, "bucket", "inner"
    )
    joined = joined.filter("NOT other.is_stray OR other.variant < one.variant")
    pairs = joined.filter(_candidate_pair_sql(matching)).selectExpr(
        "one.variant AS source",
        "other.variant AS target",
        "struct(one.group AS source, other.group AS target) AS link",
    )
    return _verified(pairs, profiles, matching).select("link.*")


def _build_block_pairs(
    members: DataFrame, profiles: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return one row per `bucket` and block pair (`ones`, `others`), where `ones` is a block of outliers.

    Outlier blocks are numbered first, and each is paired with itself and all later blocks. Each member
    includes its `words` and `shortest`, the minimum size of a line it can be similar to.
    """
    variant_hash = xxhash64("variant")
    non_outlier_block = col("rows") + pmod(variant_hash, col("columns") - col("rows"))
    assigned = members.select(
        "*",
        when(col("is_stray"), pmod(variant_hash, "rows"))
        .otherwise(non_outlier_block)
        .alias("block"),
        expr(
            f"int((bigint(size) * {matching.similarity_percent} + 99) div 100) AS shortest"
        ),
    )

    def collect_blocks(lines: DataFrame, output_col: str) -> DataFrame:
        with_words = lookup(
            lines, profiles.select("variant", "words"), "variant", "inner"
        )
        member = struct(*_MEMBER_COLUMNS, "earlier", "words", "shortest")
        return with_words.groupBy("bucket", "block", "columns").agg(
            collect_list(member).alias(output_col)
        )

    outlier_blocks = collect_blocks(assigned.filter("is_stray"), "ones")
    outlier_blocks = outlier_blocks.selectExpr(
        "bucket",
        "ones",
        "block AS own_block",
        "explode(sequence(block, columns - 1)) AS block",
    )
    return lookup(
        outlier_blocks,
        collect_blocks(assigned, "others").drop("columns"),
        ["bucket", "block"],
        "inner",
    )


def _bridges_by_blocks(
    members: DataFrame, profiles: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return enough cross-group edges (`source`, `target`) to preserve connectivity in buckets with many outliers.

    Each block pair is compared within one row, so line pairs are never shuffled or materialised. An outlier
    skips groups it has already matched, and all matched groups are then linked to the first of them.
    Lines with different `home` buckets co-occur in every bucket they share, so comparison is left to the earliest.
    """
    is_new_edge = f"""{_candidate_pair_sql(matching)} AND (own_block < block OR other.variant < one.variant)
        AND NOT array_contains(reached, other.group) AND arrays_overlap(one.earlier, other.earlier) IS NOT TRUE
        AND {_edit_similarity_match_sql("one", "other", matching)}"""
    edges = f"""aggregate(
        filter(others, other -> other.size >= one.shortest AND one.size >= other.shortest),
        cast(array() AS array<bigint>),
        (reached, other) -> if({is_new_edge}, array_append(reached, other.group), reached),
        reached -> transform(reached, (id, no) -> struct(if(no = 0, one.group, id) AS source, reached[0] AS target))
    )"""
    block_pairs = _build_block_pairs(members, profiles, matching)
    return block_pairs.selectExpr(
        f"inline(array_distinct(flatten(transform(ones, one -> {edges}))))"
    )


def _build_variant_profiles(
    variants: DataFrame, candidate_pairs: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return `size`, `simhash` and `words` for each candidate `variant`, plus `line` if it has a self-pair."""
    candidate_ids = candidate_pairs.select(explode(array("source", "target")))
    # Repartition once so the aggregation and joins need no further shuffle.
    texts = _filter_by_ids(
        variants.select("variant", "line"), "variant", candidate_ids
    ).repartition("variant")
    self_paired = candidate_pairs.filter("source = target").selectExpr(
        "source AS variant", "true AS is_crowded"
    )
    encoded = with_column_evaluated_once(
        texts.join(self_paired, "variant", "left"),
        "words",
        _encode_words_as_chars(col("line")),
    )
    encoded = encoded.selectExpr(
        "variant",
        "length(words) AS size",
        "words",
        "if(is_crowded, line, NULL) AS line",
    )
    return encoded.join(compute_simhashes(texts, matching.hash_bits), "variant")


def _cluster_variants(variants: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the connected component (`group`) of each `variant` that has at least one edge.

    Bucket members are first compared with a single pivot. This connects large clusters of similar
    lines in linear time, after which only the bucket's outliers are compared with the other members.
    Skipped pairs are therefore either already connected or compared in another bucket.
    """
    candidate_pairs = _find_candidate_pairs(variants, matching)
    staged_profiles = stage(
        _build_variant_profiles(variants, candidate_pairs, matching),
        options=_LINE_WRITE_OPTIONS,
    )
    self_paired = staged_profiles.select("variant", "size", "line").filter(
        "line IS NOT NULL"
    )
    profiles = staged_profiles.drop("line")
    members = stage(_shared_buckets(self_paired, matching))
    direct_pairs = candidate_pairs.filter("source != target")

    pivots = members.groupBy("bucket").agg(F.min("variant").alias("target"))
    pivot_pairs = lookup(members, pivots, "bucket").selectExpr(
        "variant AS source", "target"
    )
    components = stage(
        connected_components(
            _verified(pivot_pairs.union(direct_pairs), profiles, matching)
        )
    )
    unresolved = stage(
        _find_unresolved_members(
            stage(_with_group(members, "variant", components)), profiles
        )
    )

    has_many_outliers = col("strays") > _FEW_STRAYS
    group_edges = _find_cross_group_edges(
        unresolved.filter(~has_many_outliers), profiles, matching
    )
    group_edges = group_edges.union(
        _bridges_by_blocks(unresolved.filter(has_many_outliers), profiles, matching)
    )
    merged = stage(connected_components(group_edges))
    reassigned = _with_group(components.toDF("variant", "part"), "part", merged).select(
        "variant", "group"
    )
    return reassigned.union(merged).distinct()


def _find_repeated_lines(docs: DataFrame, matching: LineMatching) -> DataFrame:
    """Return every line but the first of each group, with its `document` and the position of the `first` occurrence."""
    raw_lines = with_column_evaluated_once(
        docs.select("doc_id", "text"), "document", _document_fingerprint()
    ).select(
        "doc_id", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = with_column_evaluated_once(
        raw_lines, "line", normalize_line(col("line"))
    ).filter(col("line") != "")
    hash_cols = dict(zip(("high", "low"), _hash_columns(col("line"))))
    metadata_cols = {
        "id": monotonically_increasing_id(),
        "bytes": octet_length("line"),
        **hash_cols,
    }
    # Store the sample in its own column so it can be read without scanning the other lines.
    sample = when(pmod("low", lit(_SAMPLE_BYTES)) < col("bytes"), col("line"))
    lines = stage(
        lines.withColumns(metadata_cols).withColumn("sample", sample),
        options=_LINE_WRITE_OPTIONS,
    )
    position = struct("doc_id", "document", "line_no")
    # Identical normalised lines form one variant, identified by their smallest ID.
    distinct_lines = lines.groupBy(*hash_cols).agg(
        F.min("id").alias("variant"), count("*").alias("count")
    )
    repeated = distinct_lines.filter(col("count") > 1).drop("count")
    exact_matches = stage(
        lookup(lines.select("id", *hash_cols), repeated, list(hash_cols), "inner").drop(
            *hash_cols
        )
    )
    duplicate_ids = exact_matches.filter(col("id") != col("variant")).select("id")
    texts = lines.selectExpr("id AS variant", "bytes", "line", "sample")
    variants = _filter_by_ids(texts, "variant", duplicate_ids, among=False)
    groups = stage(_cluster_variants(variants, matching))
    matched_ids = exact_matches.select("id").union(groups.select("variant"))
    occurrences = _filter_by_ids(
        lines.select("id", "doc_id", "document", "line_no"), "id", matched_ids
    )
    occurrences = (
        lookup(occurrences, exact_matches, "id")
        .withColumn("variant", coalesce("variant", "id"))
        .drop("id")
    )
    occurrences = stage(_with_group(occurrences, "variant", groups).drop("variant"))
    first_occurrences = occurrences.groupBy("group").agg(F.min(position).alias("first"))
    return lookup(occurrences, first_occurrences, "group").filter(
        ~position.eqNullSafe(col("first"))
    )


def find_duplicate_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return the lines `dedup_lines` removes: `doc_id`, zero-based `line_no`, `kept_doc_id` and `kept_line_no`."""
    with _workspace(docs.sparkSession):
        kept_cols = (
            col("first")[name].alias(f"kept_{name}") for name in ("doc_id", "line_no")
        )
        return stage(
            _find_repeated_lines(docs, matching)
            .select("doc_id", "line_no", *kept_cols)
            .distinct(),
            keep=True,
        )


def dedup_lines(docs: DataFrame, matching: LineMatching = LineMatching()) -> DataFrame:
    """Deduplicate lines, keeping the occurrence with the smallest `doc_id` and line number in each connected group.

    Returns all rows and columns, with duplicates removed from `text`, and adds or overwrites `n_lines`
    and `n_removed`. Lines are split on line feeds and may be of any length. Lines with no letters are
    always kept. Null text stays null and has zero lines. A null `doc_id` sorts first. Rows with the
    same `doc_id` and text are treated as one document and get the same result; ties between different
    texts with the same `doc_id` are broken by a hash of the text. Empty input returns no rows.
    """
    join_key = temp_column_name(docs)
    removed_col = f"{join_key}_gone"
    with _workspace(docs.sparkSession):
        per_document = _find_repeated_lines(docs, matching).groupBy(
            col("document").alias(join_key)
        )
        removals = stage(
            per_document.agg(collect_set("line_no").alias(removed_col)), keep=True
        )

    lines = col(f"{join_key}_lines")
    joined = lookup(
        docs.withColumn(join_key, _document_fingerprint()), removals, join_key
    )
    joined = with_column_evaluated_once(
        joined, f"{join_key}_lines", split("text", "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines) - 1), removed_col
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    output_cols = {
        "text": coalesce(deduped_text, "text"),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
        "n_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return joined.withColumns(output_cols).drop(
        join_key, removed_col, f"{join_key}_lines"
    )
