import os
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casemart.llm.rans import SCALE_BITS, Coder, CorruptBlock, normalize_frequencies
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.llm.tokenizing import Encoder
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns

FRAGMENTS = [
    *"aZé9 \t\n.,'!\xa0\x85\x1c 　漢😀\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


@settings(deadline=None)
@given(st.integers(0, 5000), st.sampled_from([1, 2, 300, 70_000]), st.floats(1.1, 9))
def test_blocks_round_trip(num_symbols, alphabet_size, skew):
    symbols = (
        np.random.default_rng(num_symbols).zipf(skew, num_symbols) - 1
    ) % alphabet_size
    frequencies = normalize_frequencies(np.bincount(symbols, minlength=alphabet_size))
    assert frequencies.sum() == 1 << SCALE_BITS
    assert np.array_equal(
        Coder(frequencies).decode(Coder(frequencies).encode(symbols)), symbols
    )


def test_encoded_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 500_000) % 5000
    counts = np.bincount(symbols)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert (
        len(Coder(normalize_frequencies(counts)).encode(symbols)) < 1.03 * entropy_bytes
    )


def test_decode_detects_corrupt_blocks():
    symbols = np.arange(600) % 7
    coder = Coder(normalize_frequencies(np.bincount(symbols)))
    block = coder.encode(symbols)
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-1], block[:5]):
        with pytest.raises(CorruptBlock):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptBlock, match="another frequency table"):
        Coder(normalize_frequencies(np.arange(1, 8))).decode(block)


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_path, uncoalesced
):
    rows = [(i * 13 % 41, generate_text(i * 5, i)) for i in range(41)]
    rows += [
        (None, "no id"),
        (50, None),
        (51, ""),
        (52, "twice"),
        (52, "twice"),
        (-1, generate_text(100_000, 1)),
    ]
    write_token_files(
        with_clashing_columns(make_documents_df(spark, rows)),
        str(tmp_path),
        tokenizer_path,
        block_tokens=1000,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_ids,
            )
        )
        offset += len(token_ids)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected
    assert len(list(tmp_path.glob("*.rans"))) == 3

    token_range = range(expected[20][1] + 1, expected[22][1])
    assert (
        read_token_files(spark, str(tmp_path), tokens=token_range)
        .orderBy("start")
        .collect()
        == expected[20:22]
    )


def test_read_rejects_corrupt_file_and_write_rejects_existing_output(
    spark, tmp_path, tokenizer_path
):
    docs_df = make_documents_df(spark, [(1, generate_text(200, 1))])
    write_token_files(docs_df, str(tmp_path), tokenizer_path)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer_path)
    (path,) = tmp_path.glob("*.rans")
    path.write_bytes(path.read_bytes()[:-4] + b"\0\0\0\0")
    with pytest.raises(Exception, match="CorruptBlock"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), tokenizer_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0
