import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql.functions import array, array_size, col, lit, xxhash64

from casemart.llm import lines as line_dedup
from casemart.llm.lines import (
    LineMatching,
    dedup_lines,
    find_duplicate_lines,
    normalize_line,
    compute_simhashes,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    reference_connected_components,
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
    words,
)


def reference_simhashes(spark, lines: set[str], bits: int) -> dict[str, int]:
    """Compute SimHashes in Python by per-bit majority vote over distinct words, using Spark only to hash the words."""
    vocabulary_df = make_documents_df(
        spark, {(word,) for line in lines for word in line.split()}, "word string"
    )
    hash_parts = array(
        *(xxhash64(lit(part), xxhash64("word")) for part in range(bits // 64))
    )
    hashes = {
        word: hash_parts_to_int(values)
        for word, values in vocabulary_df.select("word", hash_parts).collect()
    }

    def simhash(word_hashes: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(bits)
            if 2 * sum(word_hash >> bit & 1 for word_hash in word_hashes)
            > len(word_hashes)
        )

    return {
        line: simhash([hashes[word] for word in set(line.split())]) for line in lines
    }


def hash_parts_to_int(parts: list[int]) -> int:
    return sum(part % 2**64 << 64 * i for i, part in enumerate(parts))


def edit_distance(left: list[str], right: list[str]) -> int:
    costs = list(range(len(right) + 1))
    for row, left_word in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_word in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_word != right_word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_duplicate_lines(
    spark, rows: list[tuple], matching: LineMatching
) -> list[tuple]:
    lines = {
        (doc_id, line_no): " ".join(re.findall(r"[^\W\d_]+", line.lower()))
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    lines = {line_key: line for line_key, line in lines.items() if line}
    hashes = reference_simhashes(spark, set(lines.values()), matching.hash_bits)

    def is_near_duplicate(left: str, right: str) -> bool:
        differing_bits = hashes[left] ^ hashes[right]
        max_length = max(len(left.split()), len(right.split()))
        return (
            differing_bits.bit_count() <= matching.max_hamming
            and 100 * (max_length - edit_distance(left.split(), right.split()))
            >= matching.similarity_percent * max_length
        )

    canonical = reference_connected_components(
        lines,
        [
            pair
            for pair in combinations(lines, 2)
            if is_near_duplicate(*map(lines.get, pair))
        ],
    )
    return [
        (*line_key, *canonical[line_key])
        for line_key in lines
        if canonical[line_key] != line_key
    ]


def test_normalize_line_keeps_only_letter_sequences(spark):
    lines = [
        "".join(characters)
        for length in range(5)
        for characters in product("aÉ漢 \t1.", repeat=length)
    ]
    result_df = make_documents_df(spark, zip(lines), "line string").select(
        "line", normalize_line(col("line"))
    )
    assert dict(result_df.collect()) == {
        line: " ".join(re.findall("[aé漢]+", line.lower())) for line in lines
    }


def test_simhash_is_bitwise_majority_of_word_hashes(spark):
    lines = {generate_text(count, count) for count in (*range(1, 17), 300)} | {
        "echo echo echo other"
    }
    result_df = compute_simhashes(
        make_documents_df(
            spark, [(line, line) for line in lines], "variant string, line string"
        ),
        128,
    )
    assert {
        line: hash_parts_to_int(parts) for line, parts in result_df.collect()
    } == reference_simhashes(spark, lines, 128)


def test_simhash_tolerates_packed_counter_overflow_and_preserves_ansi_mode(
    spark, configure
):
    configure({"spark.sql.ansi.enabled": "true"})
    line = " ".join(map("".join, product("abcdefghijklmnopq", repeat=4)))
    result_df = compute_simhashes(
        make_documents_df(spark, [(1, line)], "variant int, line string"), 64
    )
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert (
        hash_parts_to_int(result_df.first().simhash)
        == reference_simhashes(spark, {line}, 64)[line]
    )


@pytest.mark.parametrize(
    "matching",
    [LineMatching(), LineMatching(hash_bits=64, max_hamming=14, similarity_percent=90)],
)
def test_clusters_match_brute_force(spark, uncoalesced, either_join_strategy, matching):
    base_lines = [generate_text(length, length) for length in (12, 40, 70)]
    # SimHash ignores word order, so permutations produce large buckets of dissimilar lines.
    base_lines += [
        " ".join(sorted(base_lines[1].split())),
        " ".join(reversed(base_lines[1].split())),
    ]
    lines = [replace_words(base_lines[i % 5], i % 4, i) for i in range(150)] + [
        generate_text(9, seed) for seed in range(30)
    ]
    rows = [(i * 7 % 61, "\n".join(lines[i::60])) for i in range(60)]
    expected = brute_force_duplicate_lines(spark, rows, matching)
    assert len(expected) > len(lines) - len(set(lines)) + 20
    assert_rows_equal(
        find_duplicate_lines(make_documents_df(spark, rows), matching), expected
    )


def test_lines_with_shared_passage_are_compared_without_shuffling_all_pairs(
    spark, monkeypatch
):
    passage, suffixes = generate_text(14, 1), [
        generate_text(6, 100 + i) for i in range(50)
    ]
    # Build transitive chains: each line is similar to its predecessor, but not to lines with an unrelated suffix.
    suffixes += [replace_words(suffix, 3, i) for i, suffix in enumerate(suffixes)]
    suffixes += [
        replace_words(suffix, 3, 500 + i) for i, suffix in enumerate(suffixes[70:])
    ]
    rows = list(enumerate(f"{passage} {suffix}" for suffix in suffixes))
    original_verified = line_dedup._verified
    shuffled_pair_counts = []

    def spy_verified(pairs_df, *args):
        shuffled_pair_counts.append(pairs_df.distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    monkeypatch.setitem(vars(line_dedup), "_BLOCK_LINES", 32)
    expected = brute_force_duplicate_lines(spark, rows, LineMatching())
    assert 60 < len(expected) < 90
    assert_rows_equal(find_duplicate_lines(make_documents_df(spark, rows)), expected)
    assert sum(shuffled_pair_counts) < 10 * len(rows)


def test_small_clusters_and_short_lines_are_resolved_without_exploding_ngrams(
    spark, monkeypatch
):
    lines = [replace_words(generate_text(30, i // 3), i % 3, i) for i in range(45)]
    lines += [f"see also {word}" for word in sorted(set(words(20, 1)))]
    rows = list(enumerate(lines))
    original_shared_buckets = line_dedup._shared_buckets
    ranked_line_counts = []

    def spy_shared_buckets(variants_df, *args):
        ranked_line_counts.append(variants_df.count())
        return original_shared_buckets(variants_df, *args)

    monkeypatch.setattr(line_dedup, "_shared_buckets", spy_shared_buckets)
    expected = brute_force_duplicate_lines(spark, rows, LineMatching())
    assert len(expected) == 30
    assert_rows_equal(find_duplicate_lines(make_documents_df(spark, rows)), expected)
    assert (
        ranked_line_counts == [0]
        and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    )


def test_skewed_ngram_does_not_inflate_arrays_or_drop_matches(spark, monkeypatch):
    lines = [
        f"{'echo ' * 20}{replace_words(generate_text(10, i // 2), i % 2, i)}"
        for i in range(40)
    ]
    # These two lines share only the high-frequency n-gram.
    lines += [f"{word} {'echo ' * 58}{word}" for word in ("one", "two")]
    rows = list(enumerate(lines))
    original_matches = line_dedup._matches
    array_sizes = []

    def spy_matches(arrays_df, *args):
        array_sizes.extend(
            size for size, in arrays_df.select(array_size("entries")).collect()
        )
        return original_matches(arrays_df, *args)

    overrides = {
        "_matches": spy_matches,
        "_ARRAY_BYTES": 600,
        "_FREQUENT_COUNT": 100,
        "_SAMPLE_BYTES": 300,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(line_dedup, name, value)
    matching = LineMatching(max_hamming=192)
    expected = brute_force_duplicate_lines(spark, rows, matching)
    assert len(expected) == 21
    assert_rows_equal(
        find_duplicate_lines(make_documents_df(spark, rows), matching), expected
    )
    assert max(array_sizes) < sum(array_sizes) / 3


def make_common_ngram_pairs() -> list[tuple]:
    """Build pairs of lines that have no rare n-grams and differ only in their first and last phrases."""
    rng = random.Random(0)
    phrases = [generate_text(4, seed) for seed in range(10)]
    lines = []
    for _ in range(60):
        middle = rng.choices(phrases, k=9)
        lines += [
            " ".join([rng.choice(phrases), *middle, rng.choice(phrases)])
            for _ in range(2)
        ]
    return list(enumerate(lines))


def test_pairs_sharing_many_large_buckets_are_not_compared_repeatedly(
    spark, monkeypatch
):
    rows = make_common_ngram_pairs()
    original_bridges_by_blocks = line_dedup._bridges_by_blocks
    edges = []

    def spy_bridges_by_blocks(*args):
        edges_df = original_bridges_by_blocks(*args)
        edges.extend(map(frozenset, edges_df.collect()))
        return edges_df

    monkeypatch.setattr(line_dedup, "_bridges_by_blocks", spy_bridges_by_blocks)
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 8)
    assert_rows_equal(
        find_duplicate_lines(make_documents_df(spark, rows)),
        brute_force_duplicate_lines(spark, rows, LineMatching()),
    )
    assert edges and len(edges) == len(set(edges))


def test_shuffle_count_per_run_is_bounded(spark, configure, uncoalesced):
    num_partitions, sc = 13, spark.sparkContext
    configure({"spark.sql.shuffle.partitions": str(num_partitions)})
    sc.setLocalProperty("spark.jobGroup.id", "line-shuffles")
    try:
        find_duplicate_lines(
            make_documents_df(
                spark,
                [(i, replace_words(generate_text(40, 1), 1, i)) for i in range(20)],
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_stage_ids = [
        list(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("line-shuffles")
    ]
    # AQE runs each query stage as the final stage of a separate job.
    task_counts = [
        tracker.getStageInfo(max(stage_ids)).numTasks
        for stage_ids in job_stage_ids
        if stage_ids
    ]
    assert 0 < sum(count >= num_partitions for count in task_counts) <= 16


def test_long_lines_match_up_to_threshold_even_when_shifted(spark):
    first, second, third = (words(200, seed) for seed in range(3))
    lines = [
        first,
        first[40:],
        second,
        ["other"] * 40 + second[40:],
        third,
        ["else"] * 41 + third[41:],
    ]
    rows = list(enumerate(map(" ".join, lines)))
    assert_rows_equal(
        find_duplicate_lines(
            make_documents_df(spark, rows), LineMatching(max_hamming=192)
        ),
        [(1, 0, 0, 0), (3, 0, 2, 0)],
    )


def make_near_threshold_pairs() -> list[tuple]:
    """Pair lines with copies whose word substitutions, deletions or insertions are evenly spaced to break the most n-grams."""
    rng, lines = random.Random(0), []
    for seed, (length, step) in enumerate(
        product((4, 5, 6, 9, 10, 15, 20, 27, 40), (4, 5, 5, 5, 10, 40))
    ):
        base = words(length, seed)
        edited = list(base)
        for index in reversed(range(rng.randrange(min(step, length)), length, step)):
            edited[index : index + 1] = rng.choice(
                [["other"], [], [base[index], "added"]]
            )
        lines += [" ".join(base), " ".join(edited)]
    return list(enumerate(lines))


@pytest.mark.parametrize(
    "matching, recall",
    [
        (LineMatching(), 0.95),
        (LineMatching(max_hamming=192), 1),
        (LineMatching(max_hamming=192, similarity_percent=60), 1),
    ],
)
def test_recall_against_edit_similarity_baseline(spark, matching, recall):
    rows = make_near_threshold_pairs()
    baseline = brute_force_duplicate_lines(
        spark,
        rows,
        LineMatching(max_hamming=192, similarity_percent=matching.similarity_percent),
    )
    actual = set(
        map(
            tuple,
            find_duplicate_lines(make_documents_df(spark, rows), matching).collect(),
        )
    )
    assert len(actual & set(baseline)) >= recall * len(baseline) > 30
    assert actual == set(brute_force_duplicate_lines(spark, rows, matching))


def test_dedup_removes_only_duplicate_lines(spark):
    rows = [
        (2, "Posted on 2021-03-04!\nown words\n\n---\nOwn  words."),
        (1, "intro\nposted on 1999/12/31\n\n---"),
        (3, "intro"),
        (4, None),
        (5, ""),
        (6, "twice\nnameless"),
        (6, "twice\nnameless"),
        (None, "nameless"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    expected = [
        (2, "own words\n\n---", 5, 2),
        (*rows[1], 4, 0),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
    ]
    expected += [(6, "twice", 2, 1), (6, "twice", 2, 1), (None, "nameless", 1, 0)]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"), expected
    )


def test_handles_very_long_lines(spark):
    huge_line = " ".join(map("".join, zip(words(200_000, 1), words(200_000, 2))))
    long_line = generate_text(5000, 3)
    rows = [
        (1, huge_line),
        (2, huge_line.upper()),
        (3, long_line),
        (4, replace_words(long_line, 2, 4)),
    ]
    assert_rows_equal(
        find_duplicate_lines(make_documents_df(spark, rows)),
        [(2, 0, 1, 0), (4, 0, 3, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0
