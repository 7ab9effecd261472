import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit

from casemart.llm.archive import archive_pages, archive_records, restore_records
from casemart.llm.queries import warc_round_trip
from casemart.llm.warc import MalformedWarc, field, parse_records, read_warc, write_warc
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import make_documents_df, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "é" * 499 + "x"
# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "http://a.example/", LARGE),
    (7, "http://b.example/ü x\r\nPage-ID: 99", LARGE),
    (7, "http://b.example/ü x\r\nPage-ID: 99", LARGE),
    (None, None, LARGE),
    (2, "", SMALL),
    (3, None, SMALL),
    (4, None, None),
    (5, None, ""),
    (6, "http://c.example/", FAKE_WARC_HEADER),
    (8, "http://d.example/", "long " * 2_000_000),
]


def record(kind: str, block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"WARC-Type: {kind}",
            *fields,
            f"content-length:  {len(block)}",
            "",
            "",
        ]
    )
    return header.encode("latin-1") + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, either_join_strategy
):
    with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result = warc_round_trip(spark, str(tmp_path)).toArrow()
    expected = []
    for page_id, _, html in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        dedup_fields = ("revisit", 7) if page_id in (1, None) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields)
        )
    assert_rows_equal(result, expected)
    assert_matches_sql(result, "warc_round_trip", tmp_path)


def test_payloads_are_deduplicated_and_revisits_reference_their_response(
    spark, tmp_path
):
    archive_pages(
        make_documents_df(spark, EDGE_CASE_PAGES[:8], PAGE_SCHEMA), str(tmp_path)
    )
    expected_payloads = [
        (hashlib.sha256(html.encode()).digest(), html.encode())
        for html in (LARGE, SMALL)
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/payloads.parquet"), expected_payloads
    )
    records_df = restore_records(spark, str(tmp_path))
    ids_df = records_df.select(
        "page_id", field("head", "warc-record-id"), field("head", "WARC-Refers-To")
    )
    ids_by_page = {row[0]: row[1:] for row in ids_df.collect()}
    assert (
        ids_by_page[1][1] == ids_by_page[None][1] == ids_by_page[7][0]
        and ids_by_page[7][1] is None
    )


def test_external_warc_files_are_restored_byte_for_byte(spark, tmp_path):
    http_content_type = "Content-Type: application/http;msgtype=response"
    image = bytes(range(256)) * 4
    originals = [
        record("warcinfo", b"software: made up\r\n\r\nformat: WARC"),
        record(
            "response",
            b"HTTP/1.1 200 OK\r\nDate: Monday\r\n\r\n" + image,
            http_content_type,
            "X-Odd:caf\xe9 ",
        ),
        record(
            "response",
            b"HTTP/1.1 200 OK\r\nDate: Friday\r\n\r\n" + image,
            http_content_type,
        ),
        record("response", b"no HTTP header at all", http_content_type),
        record("metadata", b""),
        record("metadata", b""),
    ]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put/plain.warc").write_bytes(b"".join(originals[:2]))
    (tmp_path / "in put/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, originals[2:]))
    )

    archive_records(read_warc(spark, f"{tmp_path}/in put"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads.parquet").count() == 3
    restored_df = restore_records(spark, f"{tmp_path}/archive").orderBy(
        desc("file"), "record_no"
    )
    write_warc(restored_df, f"{tmp_path}/out")
    output_paths = sorted(Path(tmp_path, "out").glob("*.warc.gz"))
    assert b"".join(
        gzip.decompress(path.read_bytes()) for path in output_paths
    ) == b"".join(originals)


@pytest.mark.parametrize(
    "damage", [lambda df: df.limit(0), lambda df: df.withColumn("payload", lit(b"?"))]
)
def test_restore_fails_on_missing_or_corrupt_payload(spark, tmp_path, damage):
    archive_pages(
        make_documents_df(spark, EDGE_CASE_PAGES[:1], PAGE_SCHEMA), f"{tmp_path}/good"
    )
    spark.read.parquet(f"{tmp_path}/good/heads.parquet").write.parquet(
        f"{tmp_path}/bad/heads.parquet"
    )
    damage(spark.read.parquet(f"{tmp_path}/good/payloads.parquet")).write.parquet(
        f"{tmp_path}/bad/payloads.parquet"
    )
    with pytest.raises(Exception, match="no intact payload"):
        restore_records(spark, f"{tmp_path}/bad").collect()


@pytest.mark.parametrize(
    "content",
    [record("resource", b"abc")[:-5], record("resource", b"")[:20], b"<html>\r\n"],
)
def test_malformed_warc_is_rejected(content):
    with pytest.raises(MalformedWarc):
        list(parse_records(io.BytesIO(content)))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    make_documents_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert warc_round_trip(spark, str(tmp_path)).count() == 0
