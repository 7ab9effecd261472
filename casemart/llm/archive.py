"""A content-addressed web archive: each payload is stored once, keyed by its SHA-256.

    payloads.parquet    address, payload
    heads.parquet       each record's raw header and the address of its payload

Joining the two tables reconstructs every record byte for byte. Digests are verified on every read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    raise_error,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from casemart.llm.frames import workspace
from casemart.llm.warc import RECORD_END, build_page_header
from casemart.operators.joins import lookup
from casemart.sources.storage import literal_pattern, stage
from casemart.sources.tables import table_path

REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def content_address(content: Column | str) -> Column:
    """Return the binary SHA-256 digest of `content`."""
    return unhex(sha2(content, 256))


def _write_tables(payloads_df: DataFrame, headers_df: DataFrame, folder: str) -> None:
    """Write the payloads, then the headers. Payloads are deduplicated by content, so hash collisions are detected."""
    non_empty_df = payloads_df.filter(octet_length("payload") > 0)
    deduplicated_df = non_empty_df.distinct().select(
        content_address("payload").alias("address"), "payload"
    )
    deduplicated_df.write.parquet(table_path(folder, "payloads"), compression="zstd")
    collisions_df = (
        _read_table(payloads_df.sparkSession, folder, "payloads")
        .groupBy("address")
        .count()
        .filter("count > 1")
    )
    if not collisions_df.isEmpty():
        raise ValueError(f"Different payloads in {folder} have the same SHA-256.")
    headers_df.write.parquet(table_path(folder, "heads"), compression="zstd")


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(table_path(folder, name)))


def archive_records(records_df: DataFrame, folder: str) -> None:
    """Archive WARC records (`head`, `payload`), as returned by `read_warc`, in a new folder.

    Null payloads are treated as empty, and empty payloads have a null address. Rows with a null `head` are
    dropped. Duplicate records are preserved. Extra columns are stored with the headers; an existing
    `address` column is overwritten.
    """
    records_df = records_df.filter(col("head").isNotNull())
    headers_df = records_df.withColumn(
        "address", when(octet_length("payload") > 0, content_address("payload"))
    ).drop("payload")
    with workspace(records_df.sparkSession):
        _write_tables(records_df.select("payload"), headers_df, folder)


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    revisit_bytes: int = REVISIT_BYTES,
    fetched_at: str = UNKNOWN_DATE,
) -> None:
    """Archive one WARC record per row of `pages_df` (`page_id`, `url`, `html`) in a new folder.

    The payload is the UTF-8 encoded HTML, with no size limit; null HTML becomes an empty payload. Among
    pages sharing a payload of at least `revisit_bytes`, the one with the largest `page_id` becomes a
    response record and the others become revisit records that refer to it. Smaller payloads are always
    responses. Rows tied for the largest id are all responses, and null ids sort lowest. A null URL is
    written as about:blank. Empty input produces an empty archive. Extra columns are ignored.
    """
    payloads_df = pages_df.select(
        "page_id", "url", concat_ws("", "html").cast("binary").alias("payload")
    )
    metadata_cols = {
        "address": content_address("payload"),
        "sha1": sha1("payload"),
        "bytes": octet_length("payload"),
    }
    with workspace(pages_df.sparkSession):
        metadata_df = stage(payloads_df.withColumns(metadata_cols).drop("payload"))
        large_payload_groups = metadata_df.filter(
            col("bytes") >= revisit_bytes
        ).groupBy("address")
        latest_df = large_payload_groups.agg(
            F.max(struct("page_id", "url")).alias("latest"), count("*").alias("count")
        )
        with_latest_df = lookup(
            metadata_df, latest_df.filter(col("count") > 1), "address"
        )
        is_not_latest = ~col("page_id").eqNullSafe(col("latest.page_id"))
        with_original_df = with_latest_df.withColumn(
            "original", when(is_not_latest, col("latest"))
        )
        address = when(col("original").isNull() & (col("bytes") > 0), col("address"))
        headers_df = with_original_df.select(
            "page_id",
            build_page_header(fetched_at).alias("head"),
            address.alias("address"),
        )
        _write_tables(payloads_df.select("payload"), headers_df, folder)


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each archived record as a binary `record` column, alongside `head` and any extra columns.

    The read fails if a payload is missing or its digest does not match its address.
    """
    headers_df = _read_table(spark, folder, "heads")
    with_payload_df = lookup(
        headers_df.filter(col("address").isNotNull()),
        _read_table(spark, folder, "payloads"),
        "address",
    )
    joined_df = with_payload_df.unionByName(
        headers_df.filter(col("address").isNull()), allowMissingColumns=True
    )
    integrity_error = raise_error(
        concat(lit("The archive has no intact payload "), F.hex("address"))
    )
    record = concat("head", coalesce("payload", lit(b"")), lit(RECORD_END))
    verified_record = when(
        content_address("payload").eqNullSafe(col("address")), record
    ).otherwise(integrity_error)
    return joined_df.withColumn("record", verified_record).drop("payload", "address")
