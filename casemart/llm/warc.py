"""Read WARC files (ISO 28500) into DataFrames and write web pages as WARC records.

A record consists of a `head` (its raw WARC header and any HTTP header) and a `payload`. On disk,
each record is terminated by two CRLFs and compressed as a separate gzip member.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

from casemart.llm import files
from casemart.llm.tasks import Batches, map_batches
from casemart.sources.storage import exists, literal_pattern, qualify_path

RECORD_END = b"\r\n\r\n"
_MANIFEST = "_manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BYTES_PER_BATCH = 4 * 1024 * 1024
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_RE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


class MalformedWarc(ValueError):
    """Raised when a file is truncated or is not a sequence of WARC records."""


def field(head: Column | str, name: str) -> Column:
    """Extract a WARC header field by case-insensitive name, or null if it is missing."""
    warc_header = substring_index(
        (col(head) if isinstance(head, str) else head).cast("string"), "\r\n\r\n", 1
    )
    return nullif(
        regexp_extract(warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        lit(""),
    )


def _record_id(page_id: Column, url: Column, sha1: Column) -> Column:
    """Build a name-based UUID, so that a page's record id is deterministic across runs."""
    digest = F.sha1(
        to_json(struct(page_id.alias("id"), url.alias("url"), sha1.alias("sha1")))
    )
    parts = (
        substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return format_string("<urn:uuid:%s-%s-5%s-8%s-%s>", *parts)


def _target_uri(url: Column) -> Column:
    """Percent-encode the URL characters that would break a header line."""
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def build_page_header(fetched_at: str) -> Column:
    """Build a page's WARC and HTTP headers from `page_id`, `url`, `original`, and the payload's `sha1` and `bytes`.

    `original` is null for a response record. For a revisit record it holds the response's `page_id` and `url`.
    """
    page_id = col("page_id")
    url = col("url")
    sha1 = col("sha1")
    original = col("original")
    http_header = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        col("bytes").cast("string"),
        lit("\r\n\r\n"),
    )
    is_revisit = original.isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, url, sha1),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original["page_id"], original["url"], sha1)
        ),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original["url"])),
        "WARC-Refers-To-Date": when(is_revisit, fetched_at),
        "Page-ID": page_id.cast("string"),
        "Refers-To-Page-ID": original["page_id"].cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            octet_length(http_header) + when(is_revisit, 0).otherwise(col("bytes"))
        ).cast("string"),
    }
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _write_file(batches: Batches, folder: str, level: int) -> Iterator[list]:
    records = (
        record.as_buffer() for batch in batches for record in batch.column("record")
    )
    if (first_record := next(records, None)) is None:
        return
    name = f"records-{TaskContext.get().partitionId():06d}.warc.gz"
    record_count = 0
    bytes_written = 0
    with files.create(f"{folder}/{name}") as stream:
        for record in chain([first_record], records):
            bytes_written += stream.write(zlib.compress(record, level, wbits=31))
            record_count += 1
    yield [name], [record_count], [bytes_written]


def write_warc(records: DataFrame, folder: str, level: int = 4) -> None:
    """Write the binary column `record` to a new folder, one `.warc.gz` file per partition.

    The manifest is written last and lists the complete files. An empty input produces only the manifest.
    """
    folder = qualify_path(records.sparkSession, folder)
    write = partial(_write_file, folder=folder, level=level)
    manifest = map_batches(
        records.select("record"), write, "file string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{_MANIFEST}/files")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield `(head, payload)` for each record in an uncompressed stream."""
    while version := stream.readline(16):
        lines = [version]
        while version.startswith(b"WARC/") and lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        if not (length_match := _CONTENT_LENGTH_RE.search(header)):
            raise MalformedWarc(f"No record header at {version!r}.")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise MalformedWarc("A record does not end where its Content-Length says.")
        http_end = (
            block.find(b"\r\n\r\n") if _HTTP_CONTENT_TYPE_RE.search(header) else -1
        )
        payload_start = http_end + 4 if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]


def _read_files(batches: Batches) -> Iterator[list]:
    for path in (
        path for batch in batches for path in batch.column("path").to_pylist()
    ):
        with io.BufferedReader(files.open_file(path), 1 << 20) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if raw.peek(2).startswith(b"\x1f\x8b")
                else raw
            )
            rows, batch_bytes = [], 0
            for record_no, (head, payload) in enumerate(parse_records(stream)):
                rows.append((path, record_no, head, payload))
                batch_bytes += len(head) + len(payload)
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield zip(*rows)
                    rows, batch_bytes = [], 0
            if rows:
                yield zip(*rows)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records under a folder as `file`, `record_no`, `head` and `payload`, streaming each file.

    Reads the files listed in the folder's manifest or, if there is none, all `.warc` and
    `.warc.gz` files. A malformed file fails the read.
    """
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{_MANIFEST}"):
        manifest = spark.read.parquet(literal_pattern(f"{folder}/{_MANIFEST}/files"))
        paths = manifest.select(concat(lit(f"{folder}/"), "file").alias("path"))
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
        )
        paths = reader.load(literal_pattern(folder)).select("path")
    num_partitions = min(
        max(paths.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_batches(
        paths.repartition(num_partitions),
        _read_files,
        "file string, record_no long, head binary, payload binary",
    )
