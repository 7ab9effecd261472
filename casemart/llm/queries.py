"""Entry points that run each corpus operator with production settings, given a session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    regexp_extract,
    sha1,
    size,
    sort_array,
    substring_index,
    when,
)

from casemart.llm import warc
from casemart.llm.archive import archive_pages, restore_records
from casemart.llm.decontamination import find_contamination
from casemart.llm.frames import workspace
from casemart.llm.jaccard import jaccard_join
from casemart.llm.licenses import scan_licenses
from casemart.llm.lines import dedup_lines
from casemart.llm.mixing import plan_mix
from casemart.llm.neighbours import nearest_neighbours
from casemart.llm.quality import QualityModel, score_quality, train_quality_model
from casemart.llm.sharding import assign_shards
from casemart.llm.token_files import read_token_files, write_token_files
from casemart.sources.storage import new_work_folder
from casemart.sources.tables import table_path

SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_ID_MODULUS = 20


def read(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out set."""
    return train_quality_model(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def encode_and_index(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back their index. Defaults to a work folder and the tokenizer in TOKENIZER_DIR."""
    folder = folder or new_work_folder(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        folder,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return read_token_files(docs.sparkSession, folder, with_ids=False)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact/near-duplicate cluster and edge count (Jaccard 0.75 on five-word shingles)."""
    return jaccard_join(read(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_quality_classifier(docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read(spark, data_dir).select("doc_id", "text"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive, restore them as WARC files and read back each page's record."""
    folder = new_work_folder(spark, "warc")
    archive_pages(read(spark, data_dir, "pages"), f"{folder}/archive")
    with workspace(spark):
        warc.write_warc(restore_records(spark, f"{folder}/archive"), f"{folder}/files")

    record_type = warc.field("head", "WARC-Type")
    has_payload = record_type == "response"
    # A revisit record has no payload; its headers describe the original response's payload.
    declared_length = regexp_extract(col("head").cast("string"), r"(\d+)\s*\z", 1).cast(
        "long"
    )
    declared_digest = substring_index(
        warc.field("head", "WARC-Payload-Digest"), ":", -1
    )
    return warc.read_warc(spark, f"{folder}/files").select(
        warc.field("head", "Page-ID").cast("long").alias("page_id"),
        when(has_payload, octet_length("payload"))
        .otherwise(declared_length)
        .alias("payload_bytes"),
        when(has_payload, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        record_type.alias("record_type"),
        warc.field("head", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's location, length and checksum, decoded from the corpus's compressed token files."""
    return encode_and_index(read(spark, data_dir))


def minimax_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    return assign_shards(read(spark, data_dir), SHARDS, carry=[checksum]).select(
        "doc_id",
        "size",
        coalesce("text_crc32", lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words to take from each document, with source weights cycling through 5, 2 and 1."""
    return plan_mix(read(spark, data_dir), SOURCE_WEIGHTS).drop("row_key")


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains, either verbatim or re-parameterised."""
    return find_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest retained detection confidence."""
    base_detections = F.filter("detections", lambda detection: detection["base"])
    retained_detections = F.filter("detections", lambda detection: detection["kept"])

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return scan_licenses(read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(concat(base_detections, retained_detections)).alias("labels"),
        coalesce(array_max(retained_detections["confidence"]), lit(0.0)).alias("score"),
    )
