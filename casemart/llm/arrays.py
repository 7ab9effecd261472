"""NumPy ragged array and 64-bit hashing utilities for processing words and n-grams without per-item Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUNS_PER_BATCH = 1 << 17


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unpack(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a string or binary column."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of `unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_runs(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each consecutive run of bytes or code points. Runs must be non-empty."""
    if len(lengths) > _RUNS_PER_BATCH:
        halves = np.array_split(lengths, 2)
        return np.concatenate(
            list(map(hash_runs, np.split(codes, [halves[0].sum()]), halves))
        )
    positional_codes = concat_ranges(np.zeros_like(lengths), lengths)
    positional_codes <<= 21
    positional_codes |= codes
    return np.add.reduceat(mix64(positional_codes), lengths_to_offsets(lengths)[:-1])


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the concatenated word bytes, word lengths and word count per text."""
    content, offsets = unpack(texts)
    is_word_byte = (content != 32) & (content - np.uint8(9) > 4)
    is_run_start = run_start_mask(is_word_byte)
    is_run_start[offsets[offsets < len(content)]] = True
    boundaries = np.append(np.flatnonzero(is_run_start), len(content))
    is_word = is_word_byte[boundaries[:-1]]
    return (
        content[is_word_byte],
        np.diff(boundaries)[is_word],
        np.diff(np.searchsorted(boundaries[:-1][is_word], offsets)),
    )


def lower_ascii(content: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return content | ((content - np.uint8(65) < 26).view(np.uint8) << 5)


def hash_windows(
    hashes: np.ndarray, token_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every sliding window of `width` tokens in each text, given the token count per text.

    Return the hashes and the start index of each window. Texts shorter than `width` produce no windows.
    """
    num_positions = max(len(hashes) - width + 1, 0)
    state = np.full(num_positions, width, np.uint64)
    for offset in range(width):
        state ^= hashes[offset : offset + num_positions]
        state *= _HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    starts = concat_ranges(
        lengths_to_offsets(token_counts)[:-1], np.maximum(token_counts - width + 1, 0)
    )
    return state[starts], starts
