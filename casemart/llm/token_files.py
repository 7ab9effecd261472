"""Read and write a corpus in parallel as compressed token ids in ascending `doc_id` order.

    frequencies.bin       frequency table shared by all blocks: one unsigned 32-bit integer per id
    tokens-NNNNNN.rans    blocks of whole documents (see `rans`), sorted within and across files
    index.parquet         one row per block: file, byte offset and length, token offset, and documents

The index is written last and lists only complete files. A folder without it is not a valid corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, spark_partition_id, xxhash64

from casemart.llm import arrays, files
from casemart.llm.frames import with_prefix_sums, workspace
from casemart.llm.rans import Coder, CorruptBlock, normalize_frequencies
from casemart.llm.tasks import Batches, map_batches, slice_batches
from casemart.llm.tokenizing import encoder_for
from casemart.sources.storage import (
    exists,
    literal_pattern,
    qualify_path,
    stage,
    write_bytes,
)

BLOCK_TOKENS = 1 << 20
_TEXT_BYTES_PER_BATCH = 2 * 1024 * 1024
_TOKENS_PER_TASK = 1 << 24
_FREQUENCIES = "frequencies.bin"
_INDEX = "index.parquet"
_BLOCK_SCHEMA = "file string, offset long, length long, tokens long, doc_ids array<long>, lengths array<long>"


def _tokenize(batches: Batches, definition: Broadcast, end_id: int) -> Iterator[list]:
    """Yield each document's `ids`, followed by one row with the token `counts` for this task."""
    encoder = encoder_for(definition.value)
    counts = np.zeros(encoder.vocabulary, np.int64)
    for batch in slice_batches(batches, size=_TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch.column("text"))
        ids = np.insert(ids, offsets[1:], end_id)
        counts += np.bincount(ids, minlength=len(counts))
        yield batch.column("doc_id"), arrays.pack(
            ids, offsets + np.arange(len(offsets))
        ), [None] * batch.num_rows
    seen_ids = np.flatnonzero(counts)
    yield [None], [None], [list(zip(seen_ids.tolist(), counts[seen_ids].tolist()))]


def _write_blocks(
    batches: Batches, folder: str, table: np.ndarray, dtype: np.dtype, tokens: int
) -> Iterator[list]:
    """Write a partition to a single file and yield the metadata of each block."""
    blocks = slice_batches(batches, "ids", tokens * dtype.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    coder = Coder(table)
    name = f"tokens-{TaskContext.get().partitionId():06d}.rans"
    offset = 0
    with files.create(f"{folder}/{name}") as stream:
        for block in chain([first_block], blocks):
            ids, doc_offsets = arrays.unpack(block.column("ids"), dtype)
            length = stream.write(coder.encode(ids))
            yield [name], [offset], [length], [len(ids)], [
                block.column("doc_id").to_pylist()
            ], [np.diff(doc_offsets)]
            offset += length


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the ids to a new folder.

    The tokenizer is a `tokenizers` JSON file and only needs to exist on the driver. Blocks hold about
    `block_tokens` ids; a longer document produces a larger block. A null or empty text is encoded as
    just `end_id`. Every row is a document: null `doc_id`s sort first, and rows sharing a `doc_id` are
    adjacent, ordered by a hash of their token ids. An empty input produces a corpus with no blocks.
    Columns other than `doc_id` and `text` are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = encoder_for(definition)
    folder = qualify_path(spark, folder)
    if not 0 <= end_id < encoder.vocabulary:
        raise ValueError(f"The tokenizer has no id {end_id}.")
    if exists(spark, f"{folder}/{_FREQUENCIES}"):
        raise FileExistsError(f"{folder} already holds token files.")
    with workspace(spark):
        tokenize = partial(
            _tokenize,
            definition=spark.sparkContext.broadcast(definition),
            end_id=end_id,
        )
        texts = docs.select(col("doc_id").cast("long"), "text")
        tokenized = stage(
            map_batches(
                texts, tokenize, "doc_id long, ids binary, counts map<int, long>"
            )
        )
        totals = (
            tokenized.select(explode("counts"))
            .groupBy("key")
            .agg(F.sum("value").alias("count"))
            .toArrow()
        )
        counts = np.zeros(encoder.vocabulary, np.int64)
        counts[totals["key"].to_numpy()] = totals["count"].to_numpy()
        frequencies = normalize_frequencies(counts)
        write_bytes(spark, f"{folder}/{_FREQUENCIES}", frequencies.tobytes())

        documents = tokenized.filter(col("ids").isNotNull()).withColumn(
            "origin", spark_partition_id()
        )
        sorted_docs = documents.orderBy("doc_id", xxhash64("ids"), "origin").select(
            "doc_id", "ids"
        )
        write = partial(
            _write_blocks,
            folder=folder,
            table=frequencies,
            dtype=encoder.dtype,
            tokens=block_tokens,
        )
        blocks = stage(map_batches(sorted_docs, write, _BLOCK_SCHEMA))
        with_prefix_sums(
            blocks, ["file", "offset"], {"start": col("tokens")}
        ).write.parquet(f"{folder}/{_INDEX}")


def _read_blocks(batches: Batches, folder: str, with_ids: bool) -> Iterator[list]:
    with files.open_file(f"{folder}/{_FREQUENCIES}") as frequency_file:
        coder = Coder(np.frombuffer(frequency_file.read(), "<u4"))
    for batch in batches:
        for name, offset, length, start, doc_ids, lengths in zip(*batch.columns):
            with files.open_file(f"{folder}/{name}") as file:
                ids = coder.decode(file.read_at(length.as_py(), offset.as_py()))
            offsets = arrays.lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlock(
                    f"The index does not describe the block at {offset} of {name}."
                )
            checksums = [
                zlib.crc32(ids[doc_start:doc_end])
                for doc_start, doc_end in pairwise(offsets)
            ]
            columns = [
                doc_ids.values,
                start.as_py() + offsets[:-1],
                lengths.values,
                checksums,
            ]
            yield (
                [*columns, pa.ListArray.from_arrays(offsets, ids.view(np.int32))]
                if with_ids
                else columns
            )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True, tokens: range | None = None
) -> DataFrame:
    """Decode a corpus into one row per document; a corrupt block fails the read.

    The columns are `doc_id`, `start` (token offset in the corpus), `n_tokens`, `ids_crc32` (checksum
    of the ids as little-endian 32-bit integers) and, if `with_ids` is set, `ids`. Given a `tokens` range,
    only the documents that overlap it are returned, and only their blocks are decoded.
    """

    def filter_by_token_range(df: DataFrame, length_col: str) -> DataFrame:
        if tokens is None:
            return df
        return df.filter(
            (col("start") < tokens.stop)
            & (col("start") + col(length_col) > tokens.start)
        )

    folder = qualify_path(spark, folder)
    blocks = filter_by_token_range(
        spark.read.parquet(literal_pattern(f"{folder}/{_INDEX}")), "tokens"
    )
    total_tokens = blocks.agg(F.sum("tokens")).first()[0] or 0
    num_partitions = max(
        total_tokens // _TOKENS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    partitioned = blocks.select(
        "file", "offset", "length", "start", "doc_ids", "lengths"
    ).repartitionByRange(num_partitions, "start")
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return filter_by_token_range(
        map_batches(
            partitioned, partial(_read_blocks, folder=folder, with_ids=with_ids), schema
        ),
        "n_tokens",
    )
