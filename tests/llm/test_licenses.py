import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casemart.llm.licenses import RULES, Scanner, parse_rules, scan_licenses
from casemart.llm.queries import license_labels
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

SCANNER = Scanner(RULES)


def kept(text: str, scanner: Scanner = SCANNER) -> list[str]:
    return [
        detection[0] for detection in scanner.scan(text.encode())[1] if detection[-1]
    ]


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("GNU Affero General Public License, version 3", ["agpl-3.0"]),
        ("SPDX-License-Identifier: MIT", ["mit"]),
        ("GPLv2, or GPL-3.0; LGPL-2.1", ["gpl-2.0", "gpl-3.0", "lgpl-2.1"]),
        ("CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", ["cc-by-nc-nd"]),
        ("Creative Commons Attribution-ShareAlike", ["cc-by-sa"]),
        ("the 3-Clause BSD License", ["bsd-3-clause"]),
        (
            "© 2019 Somebody. Tous droits réservés.",
            ["copyright-notice", "all-rights-reserved"],
        ),
        (
            "This is free and unencumbered software released into the public domain.",
            ["unlicense"],
        ),
        ("This part is not licensed under the MIT License.", ["denied"]),
        (
            "Please submit license plates, acc. by noon; the Apache helicopter; artistic license.",
            [],
        ),
    ],
)
def test_most_specific_rule_takes_precedence(text, labels):
    assert kept(text) == labels


def test_overlaps_are_resolved_by_priority_containment_and_rule_order():
    low_priority_rules = parse_rules(
        "inner b b\nouter a a b c\nsame a a b c\nastride c c d\nbeaten e d e f", 1, 0.5
    )
    scanner = Scanner([*low_priority_rules, *parse_rules("high f f", 2, 0.9)])
    assert kept("a b c d e f b", scanner) == ["outer", "astride", "high", "inner"]


@settings(
    deadline=None,
    max_examples=8,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
@pytest.mark.parametrize("first", range(0, len(RULES), 30))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for rule in RULES[first : first + 30]:
        pattern = (
            rule.pattern.pattern.decode()
            .removesuffix("(?= )")
            .replace(r"\S+", "word")
            .replace(r"\d", "2")
        )
        example = data.draw(st.from_regex(pattern, fullmatch=True)).encode()
        assert rule.keywords & set(example.split()), (rule.label, example)


def test_base_phrase_detection_matches_brute_force(spark, tmp_path):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    texts = [
        None,
        "",
        "CC-BY cc_by\nCC BY-NC",
        "mit licenseé, MIT\x00LICENSE",
        "GNU General Public License, version 3",
    ]
    texts += [
        f"Apache License {generate_text(200_000, 1)} not licensed under the MIT license",
        "mit\xa0license",
        "cc by " * 3000,
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (start, " ".join(words[start : start + width]))
            for width in (2, 4)
            for start in range(len(words) - width + 1)
        )
        matches = [
            (start, phrases[ngram]) for start, ngram in ngrams if ngram in phrases
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = license_labels(spark, str(tmp_path))
    assert_rows_equal(result_df.drop("labels", "score"), expected)
    assert_rows_equal(
        result_df.filter("doc_id in (0, 4)").select("labels", "score"),
        [("", 0.0), ("gpl,gpl-3.0", 0.95)],
    )


def test_other_columns_pass_through(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, [(1, "an MIT License")]))
    (row,) = scan_licenses(docs_df).collect()
    assert (row.label, row["a.b"], row.n_words, row.detections) == (
        "mine",
        "mine",
        3,
        [("mit", 1, 2, 0.8, True, True)],
    )
    assert scan_licenses(docs_df.limit(0)).count() == 0
