"""Block compression of token ids with a static range asymmetric numeral system (rANS; Duda, 2013).

All blocks of a corpus share one frequency table and are otherwise independent. Symbols are assigned
round-robin to interleaved coders, or lanes (Giesen, "Interleaved entropy coders", 2014), which are
vectorised with NumPy. Block layout, little-endian:

    "rANS" | symbols u32 | lanes u32 | words u32 | table CRC-32 | symbols CRC-32 | body CRC-32
    checkpoint: each lane's initial decoder state, u64
    words: u32, in the order the decoder reads them
"""

from __future__ import annotations

import struct
import zlib
from functools import cached_property

import numpy as np

SCALE_BITS = 20
_MAGIC = b"rANS"
_HEADER = struct.Struct("<4s6I")
# Each lane's state stays in [L, L * 2 ** 32), where L is this bound.
_STATE_LOWER_BOUND = 1 << 31
_SYMBOLS_PER_LANE = 512


class CorruptBlock(ValueError):
    """A block is damaged, or was written with another frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to 2 ** SCALE_BITS, with at least 1 for every observed symbol."""
    observed = counts > 0
    remaining_slots = (1 << SCALE_BITS) - int(observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"A table holds at most {1 << SCALE_BITS} different symbols.")
    frequencies = observed + np.floor(
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[np.argmax(counts)] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies.astype("<u4")


class Coder:
    """Encodes and decodes blocks using a frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._checksum = zlib.crc32(frequencies.astype("<u4"))
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(len(self._frequencies))
        return np.repeat(
            symbols.astype(np.min_scalar_type(symbols[-1])), self._frequencies
        )

    def encode(self, symbols: np.ndarray) -> bytes:
        """Encode symbols into one block. Every symbol must have a non-zero frequency."""
        lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        frequencies = self._frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("A symbol is missing from the frequency table.")
        states = np.full(lanes, _STATE_LOWER_BOUND, np.int64)
        emitted = []
        for offset in reversed(range(0, len(symbols), lanes)):
            frequency = frequencies[offset : offset + lanes]
            state = states[: len(frequency)]
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            emitted.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient = state // frequency
            state += (
                quotient * ((1 << SCALE_BITS) - frequency)
                + starts[offset : offset + lanes]
            )
        words = b"".join(reversed(emitted))
        body = states.astype("<u8").tobytes() + words
        checksums = self._checksum, zlib.crc32(symbols.astype("<u4")), zlib.crc32(body)
        return (
            _HEADER.pack(_MAGIC, len(symbols), lanes, len(words) // 4, *checksums)
            + body
        )

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into uint32 symbols. Raise `CorruptBlock` if header or checksum validation fails."""
        if len(block) < _HEADER.size:
            raise CorruptBlock("The block is cut off.")
        magic, count, lanes, word_count, table_crc, symbols_crc, body_crc = (
            _HEADER.unpack_from(block)
        )
        body = memoryview(block)[_HEADER.size :]
        expected = (
            _MAGIC,
            count // _SYMBOLS_PER_LANE + 1,
            8 * lanes + 4 * word_count,
            body_crc,
        )
        if (magic, lanes, len(body), zlib.crc32(body)) != expected:
            raise CorruptBlock("The block's bytes do not match its header.")
        if table_crc != self._checksum:
            raise CorruptBlock("The block was written with another frequency table.")
        states = np.frombuffer(body, "<u8", lanes).astype(np.int64)
        words = np.frombuffer(body[8 * lanes :], "<u4")
        symbols, words_read = np.empty(count, "<u4"), 0
        for offset in range(0, count, lanes):
            state = states[: min(lanes, count - offset)]
            slot = state & ((1 << SCALE_BITS) - 1)
            symbol = self._symbol_at[slot].astype(np.intp)
            symbols[offset : offset + lanes] = symbol
            state >>= SCALE_BITS
            state *= self._frequencies[symbol]
            state += slot - self._starts[symbol]
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)[
                : word_count - words_read
            ]
            state[renorm_lanes] = (state[renorm_lanes] << 32) | words[
                words_read : words_read + len(renorm_lanes)
            ]
            words_read += len(renorm_lanes)
        if zlib.crc32(symbols) != symbols_crc:
            raise CorruptBlock("The decoded symbols do not match their checksum.")
        return symbols
