import pyarrow as pa

from casemart.llm.decontamination import decontaminate, find_contamination
from casemart.llm.templates import Kind, tokenize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)

ITEM_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION_TEMPLATE = (
    "{0} carries {4} {6} of flour to the mill, and {1} brings {5} {7} more by cart. "
    "How much flour is left once {2} has baked bread for {3} with all of the first load?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", "3", "12", "kg", "kg"
)


def within(passage: str, seed: int = 0) -> str:
    return f"{generate_text(30, seed)} {passage} {generate_text(30, seed + 1)}"


def test_tokenize_assigns_token_kinds():
    tokens = tokenize(
        pa.array(["The price: Émile paid $1,250.50 for two kg.", None, "漢字 ok"])
    )
    expected_kinds = "WORD WORD NAME WORD UNIT NUMBER WORD NUMBER UNIT WORD WORD WORD"
    assert [
        Kind(kind).name for kind in tokens.kinds
    ] == expected_kinds.split() and tokens.counts.tolist() == [9, 0, 3]


def test_detects_reparameterized_questions_only_with_consistent_slots(
    spark, either_join_strategy
):
    passages = [
        ORIGINAL_QUESTION,
        QUESTION_TEMPLATE.format(
            "Zoë", "Ravi", "Zoë", "Ravi", "seven", "1,200.5", "pounds", "pounds"
        ),
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        QUESTION_TEMPLATE.format("Zoë", "Ravi", "Omar", "Lin", "3", "12", "kg", "kg"),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", "Zoë", "Zoë", "3", "12", "kg", "miles"),
        " ".join(ORIGINAL_QUESTION.split()[4:13]),
        " ".join(sorted(ORIGINAL_QUESTION.split())),
    ]
    docs_df = make_documents_df(spark, enumerate(map(within, passages)))
    expected = [
        (0, True, 1, 7, 1.0, 30, 0),
        (1, True, 1, 7, 1.0, 30, 8),
        (2, True, 1, 7, 1.0, 30, 0),
    ]
    expected += [
        (3, True, 1, 7, 1.0, 30, 0),
        *((doc_id, False, 0, None, None, None, None) for doc_id in range(4, 8)),
    ]
    assert_rows_equal(
        find_contamination(
            docs_df, make_documents_df(spark, [(7, ORIGINAL_QUESTION)], ITEM_SCHEMA)
        ),
        expected,
    )


def test_detects_number_heavy_questions(spark, either_join_strategy):
    # Synthetic benchmark questions and passages.
    items = [
        "What is 15% of 240 dollars plus 30 dollars?",
        "Find the mean of 12, 15, 18, 21, 24, 27, 30 and 33.",
        "Add 3 kg, 5 kg and 7 kg to 12 kg, 14 kg or 4 kg.",
        "Compute 17 * 23 + 41 * 59 - 61 * 67 + 71 * 73.",
        "What is 19 * 37?",
    ]
    reparameterized = [
        "What is 20% of 500 euros plus 45 euros?",
        "Find the mean of 2, 4, 8, 16, 32, 64, 128 and 256.",
        "Add 1 lb, 2 lb and 6 lb to 9 lb, 11 lb or 8 lb.",
    ]
    clean = [
        "Add 1 lb, 2 miles and 6 days to 9 volts, 11 cups or 8 lb.",
        "Count in threes: 12, 15, 18, 21, 24, 27, 30 and so on.",
        "Compute 1 2 3 4 5 6 7 8.",
        "What is 2 * 3?",
    ]
    docs_df = make_documents_df(
        spark,
        enumerate(
            map(within, [*items, *map(str.upper, items), *reparameterized, *clean])
        ),
    )
    benchmark_df = make_documents_df(spark, enumerate(items), ITEM_SCHEMA)
    expected = [(doc_id, doc_id % 5, 1.0) for doc_id in range(10)]
    expected += [(10, 0, 8 / 10), (11, 1, 12 / 13), (12, 2, 14 / 16)]
    contaminated_df = find_contamination(docs_df, benchmark_df).filter("contaminated")
    assert_rows_equal(contaminated_df.select("doc_id", "item_id", "coverage"), expected)
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df).select("doc_id"),
        [(13,), (14,), (15,), (16,)],
    )


def test_coverage_matches_brute_force(spark, uncoalesced):
    items = [words(40, 500 + i) for i in range(10)]
    texts = [words(20, i) + items[i % 10][i % 7 :][: i // 2] for i in range(80)]
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams, item = {
            tuple(text[start : start + 8]) for start in range(len(text) - 7)
        }, items[doc_id % 10]
        covered = {
            start + offset
            for start in range(33)
            if tuple(item[start : start + 8]) in ngrams
            for offset in range(8)
        }
        expected.append(
            (doc_id, doc_id % 10, len(covered) / 40)
            if len(covered) >= 12
            else (doc_id, None, None)
        )
    benchmark_df = make_documents_df(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    result_df = find_contamination(
        make_documents_df(spark, enumerate(map(" ".join, texts))), benchmark_df
    )
    assert_rows_equal(result_df.select("doc_id", "item_id", "coverage"), expected)


def test_handles_edge_case_rows(spark):
    short_text = generate_text(5, 9)
    numeric_text = " ".join(map(str, range(20)))
    items = [
        (2, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, short_text),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, numeric_text),
    ]
    contaminated_rows = [
        (1, f"{generate_text(200_000, 3)} {ORIGINAL_QUESTION}"),
        (None, within(short_text)),
        (2, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
    ]
    clean_rows = [
        (2, "same id, but clean"),
        (3, None),
        (4, ""),
        (5, "too short"),
        (6, " ".join(map(str, range(50, 90)))),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, contaminated_rows + clean_rows)
    )
    benchmark_df = with_clashing_columns(make_documents_df(spark, items, ITEM_SCHEMA))

    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("contaminated")
        .select("doc_id", "n_items", "item_id", "first_token")
    )
    assert_rows_equal(
        contaminated_df,
        [(1, 1, 1, 200_000), (None, 1, None, 30), (2, 1, 1, 0), (2, 1, 1, 0)],
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        with_clashing_columns(make_documents_df(spark, clean_rows)),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs_df = make_documents_df(spark, [(1, ORIGINAL_QUESTION)])
    benchmark_df = make_documents_df(spark, [(1, ORIGINAL_QUESTION)], ITEM_SCHEMA)
    assert (
        decontaminate(docs_df, make_documents_df(spark, [], ITEM_SCHEMA)).count() == 1
    )
    assert find_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
