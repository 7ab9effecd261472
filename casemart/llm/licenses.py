"""Detect licenses in text using ordered regex rules.

A rule's regex runs only on texts that contain one of its keywords. When detections overlap, the
higher-priority one suppresses the other. At equal priority, a detection suppresses any it contains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casemart.llm import license_rules
from casemart.llm.tasks import annotate

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_PATTERN_MACROS = {"... ": r"(?:\S+ ){0,6}?", "VERSION ": "(?:v ?|ver |version )?"}
_DETECTION_SCHEMA = "label: string, first_word: long, last_word: long, confidence: double, base: boolean, kept: boolean"


class Rule(NamedTuple):
    """A license detection rule. Detections from a `base` rule are relevant even when suppressed."""

    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float
    base: bool


def parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    """Parse a rule table in the format documented in `license_rules`."""
    rules = []
    for line in filter(str.strip, table.splitlines()):
        label, keywords, regex = line.split(maxsplit=2)
        for macro, expansion in _PATTERN_MACROS.items():
            regex = regex.replace(macro, expansion)
        pattern = re.compile(f" (?:{regex})(?= )".encode())
        rules.append(
            Rule(
                label,
                frozenset(keywords.encode().split(b",")),
                pattern,
                priority,
                confidence,
                base,
            )
        )
    return rules


RULES = (
    *parse_rules(license_rules.NEGATIONS, priority=5, confidence=0.1),
    *parse_rules(license_rules.WORDINGS, priority=4, confidence=0.99),
    *parse_rules(license_rules.IDENTIFIERS, priority=3, confidence=0.95),
    *parse_rules(license_rules.BASE_PHRASES, priority=2, confidence=0.8, base=True),
    *parse_rules(license_rules.FAMILIES, priority=2, confidence=0.7),
    *parse_rules(license_rules.HINTS, priority=1, confidence=0.3),
)


def _resolve_matches(
    matches: Iterable[tuple[int, int, Rule]], num_words: int
) -> list[tuple]:
    """Resolve overlaps among (first word, last word, rule) matches in rule order; return detections in text order."""
    max_priority = np.full(num_words, -np.inf)
    max_end = np.full(num_words, -1)
    detections = []
    for first, last, rule in sorted(
        matches, key=lambda match: (-match[2].priority, match[0] - match[1])
    ):
        span = slice(first, last + 1)
        is_kept = bool(
            max_end[first] < last and max_priority[span].max() <= rule.priority
        )
        if is_kept:
            max_priority[span], max_end[span] = rule.priority, np.maximum(
                max_end[span], last
            )
        detections.append(
            (rule.label, first, last, rule.confidence, rule.base, is_kept)
        )
    return sorted(detections, key=lambda detection: detection[1:3])


class Scanner:
    """Apply ordered rules to text, prefiltering them with an inverted keyword index."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._gated_by = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated_by[keyword].append(rule_id)
        self._keywords = frozenset(self._gated_by)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and detections for a UTF-8 text."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        rule_ids = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated_by[keyword]
        }
        if not rule_ids:
            return len(words), []
        normalized_text = b" ".join([b"", *words, b""])
        space_offsets = np.flatnonzero(np.frombuffer(normalized_text, np.uint8) == 32)
        matches = []
        for rule in (self._rules[rule_id] for rule_id in sorted(rule_ids)):
            for match in rule.pattern.finditer(normalized_text):
                start, stop = space_offsets.searchsorted(match.span()).tolist()
                matches.append((start, stop - 1, rule))
        return len(words), _resolve_matches(matches, len(words))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each row's full text and add `n_words` and `detections`, ordered by position.

    Each detection has a `label`, zero-based `first_word` and `last_word` indices, a `confidence`, a `base`
    phrase flag and a `kept` flag (false if suppressed). Ties on span and priority go to the earlier rule.
    Words are split on non-alphanumeric ASCII characters.

    Null or empty texts have no words or detections. Rows are scanned independently, including duplicates.
    Existing `n_words` or `detections` columns are overwritten; all others pass through, including nulls.
    """
    scanner = Scanner(rules)

    def scan_batch(texts: pa.Array) -> Iterable:
        return zip(*map(scanner.scan, texts.cast(pa.binary()).to_pylist()))

    return annotate(
        docs, scan_batch, f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>"
    )
