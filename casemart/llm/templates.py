"""Tokenize texts into templates: word sequences in which numbers, names and units are typed placeholders."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from casemart.llm import arrays


class Kind(IntEnum):
    """Token type. Every kind except WORD is a template slot."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
billion dozen"""

UNITS = """% $ € £ ¥ ° percent dollar dollars cent cents euro euros pound pounds yen rupee rupees usd eur gbp
mm cm km ft millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
kilometres inch inches foot feet yard yards mile miles acre acres hectare hectares
mg kg lb lbs oz gram grams kilogram kilograms ounce ounces ton tons tonne tonnes
ml liter liters litre litres gallon gallons quart quarts pint pints cup cups
second seconds minute minutes hour hours day days week weeks month months year years
mph kph degree degrees celsius fahrenheit kelvin kb mb gb byte bytes watt watts kw kwh volt volts joule joules
calorie calories"""

# These words are capitalised only because they start a sentence, so they are never treated as names.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute determine did do does each
every find for from give given he her his how i if in is it its last let my no now of on or our she since so solve
suppose that the their then there these they this those to today was we were what when where which while who why
will with write yesterday you your"""

_SEPARATOR, _LETTER, _CAPITAL, _DIGIT, _ALONE = range(5)
_PLACEHOLDERS = arrays.mix64(np.arange(len(Kind)) - len(Kind))


class Tokens(NamedTuple):
    """A tokenized batch: the hash of each lowercased token, its `Kind`, and the token count per text."""

    values: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray

    def canonical(self, names: bool = True) -> np.ndarray:
        """Return the hashes with slots replaced by typed placeholders. If `names` is false, names are kept."""
        slots = np.flatnonzero(
            (self.kinds != Kind.WORD) & (names | (self.kinds != Kind.NAME))
        )
        values = self.values.copy()
        values[slots] = _PLACEHOLDERS[self.kinds[slots]]
        return values


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if (
        character in "%°"
        or category == "Sc"
        or (category == "Lo" and "⺀" <= character <= "鿿")
    ):
        return _ALONE
    return {"Lu": _CAPITAL, "Nd": _DIGIT}.get(
        category, _LETTER if category[0] in "LMN" else _SEPARATOR
    )


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build class and lowercase lookup tables by code point. Characters outside the BMP are standalone tokens."""
    class_table = np.full(0x110000, _ALONE, np.uint8)
    lowercase_table = np.arange(0x110000, dtype=np.uint32)
    bmp_characters = list(map(chr, range(0x10000)))
    class_table[:0x10000] = list(map(_classify_character, bmp_characters))
    lowercase_table[:0x10000] = [
        ord(character.casefold()[0]) for character in bmp_characters
    ]
    return class_table, lowercase_table


def _split_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, the class of its first character, and the token count per text."""
    class_table, lowercase_table = _build_character_tables()
    texts = [text.replace("ß", "ss") for text in texts]
    code_points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    classes = class_table.take(code_points)
    digits = np.flatnonzero(classes[:-2] == _DIGIT)
    digit_separators = (
        digits[
            (classes[digits + 2] == _DIGIT)
            & np.isin(code_points[digits + 1], list(b".,"))
        ]
        + 1
    )
    classes[digit_separators] = _DIGIT
    in_token = classes != _SEPARATOR
    is_standalone = classes == _ALONE
    boundaries = (
        np.flatnonzero(
            (in_token[1:] != in_token[:-1]) | is_standalone[1:] | is_standalone[:-1]
        )
        + 1
    )
    is_token = in_token[boundaries[:-1]]
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]
    counts = np.diff(
        np.searchsorted(
            starts, arrays.lengths_to_offsets([len(text) + 1 for text in texts])
        )
    )
    return (
        arrays.hash_runs(lowercase_table.take(code_points[in_token]), lengths),
        classes[starts],
        counts,
    )


@cache
def _build_vocabulary() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary hashes, their kinds, and a prefilter indexed by the low 16 bits of a hash."""
    hashes, _, counts = _split_tokens([SENTENCE_OPENERS, NUMBER_WORDS, UNITS])
    order = np.argsort(hashes)
    prefilter = np.zeros(1 << 16, bool)
    prefilter[hashes.astype(np.uint16)] = True
    return (
        hashes[order],
        np.repeat([Kind.WORD, Kind.NUMBER, Kind.UNIT], counts)[order],
        prefilter,
    )


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into alphanumeric tokens and classify them. Punctuation and whitespace are dropped.

    A number starts with a digit or is spelled out. A name starts with a capital and is not in the
    vocabulary. Each ideograph or unit symbol is a separate token.
    """
    token_hashes, first_classes, counts = _split_tokens(texts.fill_null("").to_pylist())
    kinds = np.array(
        [Kind.WORD, Kind.WORD, Kind.NAME, Kind.NUMBER, Kind.WORD], np.int8
    )[first_classes]
    vocab_hashes, vocab_kinds, prefilter = _build_vocabulary()
    candidates = np.flatnonzero(prefilter.take(token_hashes.astype(np.uint16)))
    vocab_indices = np.minimum(
        np.searchsorted(vocab_hashes, token_hashes[candidates]), len(vocab_hashes) - 1
    )
    in_vocab = vocab_hashes[vocab_indices] == token_hashes[candidates]
    kinds[candidates[in_vocab]] = vocab_kinds[vocab_indices[in_vocab]]
    return Tokens(token_hashes, kinds, counts)
