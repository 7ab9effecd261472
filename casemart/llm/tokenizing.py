"""Encode texts as token ids with the `tokenizers` library, caching the result for each distinct word."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from casemart.llm import arrays

_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 40

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b'!"#$%&()*,-./:;?'))
# In UTF-8, every non-ASCII whitespace character starts with one of the listed bytes.
_MAY_BE_WHITESPACE = (_BYTES <= 32) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level BPE starts a new token at the space before a word and at punctuation after a
    letter. Texts are split there and the ids are cached per piece. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._known: dict[bytes, bytes] = {}
        self._token_bytes = self._bytes_per_token(json.loads(definition))

    def _bytes_per_token(self, spec: dict) -> np.ndarray | None:
        """Return each token's byte length by id, or None if texts cannot be safely split for this tokenizer."""
        pre_tokenizer = spec["pre_tokenizer"] or {}
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        has_bpe_options = any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        is_byte_bpe = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and model["type"] == "BPE"
        )
        if (
            not is_byte_bpe
            or has_bpe_options
            or pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
        ):
            return None
        contents = pa.array([token["content"] for token in added_tokens], pa.string())
        has_match_flags = any(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        )
        has_spaces = any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
        has_all_bytes = sum(len(token) == 1 for token in model["vocab"]) >= 256
        if (
            has_match_flags
            or has_spaces
            or not has_all_bytes
            or len(_pretokenize(contents)[0]) != len(added_tokens)
        ):
            return None
        lengths = np.zeros(self.vocabulary, np.int64)
        lengths[list(model["vocab"].values())] = [
            len(token) for token in model["vocab"]
        ]
        lengths[[token["id"] for token in added_tokens]] = [
            len(token["content"].encode()) for token in added_tokens
        ]
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return arrays.unpack(
                pa.array(
                    [np.array(enc.ids, self.dtype).tobytes() for enc in encodings]
                ),
                self.dtype,
            )
        pieces, first_piece_indices = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = arrays.unpack(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices), self.dtype
        )
        return ids, offsets[first_piece_indices]

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        cache_keys = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.array(list(map(self._known.get, cache_keys)), object)
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        if len(cache_misses):
            uncached_pieces = pieces.take(cache_misses)
            words = (
                uncached_pieces.cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            ids, (_, byte_offsets) = np.array(encoding.ids, self.dtype), arrays.unpack(
                uncached_pieces
            )
            offsets = np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), byte_offsets
            )
            packed_ids[cache_misses] = arrays.pack(ids, offsets).to_numpy(
                zero_copy_only=False
            )
            if len(self._known) > _MAX_CACHED_PIECES:
                # Evict the newest entries, since frequent pieces tend to be cached first.
                for key in list(islice(reversed(self._known), _MAX_CACHED_PIECES // 8)):
                    del self._known[key]
            cacheable = cache_misses[np.diff(byte_offsets) <= _MAX_CACHED_PIECE_LENGTH]
            self._known.update(zip(cache_keys[cacheable], packed_ids[cacheable]))
        return pa.array(packed_ids, pa.binary())


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries. Return the pieces and the index of each text's first piece."""
    content, offsets = arrays.unpack(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[: len(content[1:])] = (content[:-1] == 32) & ~_MAY_BE_WHITESPACE[
        content[1:]
    ]
    is_boundary[1:-1] |= _IS_LETTER[content[:-1]] & _IS_PUNCTUATION[content[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.pack(content, boundaries), np.searchsorted(boundaries, offsets)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the cached encoder for a tokenizer's JSON definition, shared by all tasks in a Python worker."""
    return Encoder(definition)
