import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from casemart.functions.timetext import (
    date_key,
    parse_date,
    parse_timestamp,
    detect_time_format,
    utc_hour,
)
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe

READABLE = [
    ("1714567890123", "epoch_ms", datetime(2024, 5, 1, 12, 51, 30, 123000)),
    ("0000000000001", "epoch_ms", datetime(1970, 1, 1, 0, 0, 0, 1000)),
    ("2024-02-29", "date_only", datetime(2024, 2, 29)),
    ("1582-10-10", "date_only", datetime(1582, 10, 10)),
    ("2024-01-01T10:00:00Z", "zulu", datetime(2024, 1, 1, 10)),
    ("2024-01-01 10:00:00.5Z", "zulu", datetime(2024, 1, 1, 10, 0, 0, 500000)),
    ("2024-01-01T03:00:00+05:45", "offset", datetime(2023, 12, 31, 21, 15)),
    ("2024-01-01T10:00:00-18:00", "offset", datetime(2024, 1, 2, 4)),
    ("2024-03-10 02:30:00", "no_zone", datetime(2024, 3, 10, 2, 30)),
    (
        "1969-12-31T23:59:59.999999",
        "no_zone",
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ),
]
UNREADABLE = [
    *(
        "",
        "n/a",
        "12:30",
        "2025",
        "today",
        "31/01/2025",
        "2025-1-5",
        "2025-02-30",
        "2025-13-01",
    ),
    *(
        "1714567890",
        "-714567890123",
        " 714567890123",
        "١٧١٤٥٦٧٨٩٠١٢٣",
        " 2025-01-01",
        "2025-01-01\n",
    ),
    *(
        "2025-01-01T10:00",
        "2025-01-01T24:00:00",
        "2025-01-01T23:59:60Z",
        "2025-01-01T10:00:00.1234567",
    ),
    *(
        "2025-01-01T10:00:00+18:01",
        "2025-01-01T10:00:00+05:60",
        "2025-01-01T10:00:00+0500",
        "2025-01-01t10:00:00z",
    ),
]


@pytest.mark.parametrize(
    "zone, ansi",
    [("UTC", "true"), ("America/New_York", "true"), ("Asia/Kathmandu", "false")],
)
def test_format_detection_and_parsing_ignore_session_timezone_and_ansi_mode(
    spark, configure, zone, ansi
):
    configure({"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi})
    cases = [
        *READABLE,
        *((text, "unreadable", None) for text in UNREADABLE),
        (None, "missing", None),
    ]
    parsed_df = create_dataframe(
        spark, "text string", [case[:1] for case in cases]
    ).withColumn("instant", parse_timestamp("text"))
    assert_rows_equal(
        parsed_df.select(
            "text", detect_time_format("text", "instant"), "instant", parse_date("text")
        ),
        [(text, time_format, ts, ts and ts.date()) for text, time_format, ts in cases],
    )


def _reference_parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch(r"[0-9]{13}", text):
        return datetime(1970, 1, 1) + timedelta(milliseconds=int(text))
    time_pattern = (
        r"[T ](\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?(?:Z|([+-])(\d\d):([0-5]\d))?"
    )
    match = re.fullmatch(rf"(\d{{4}})-(\d\d)-(\d\d)(?:{time_pattern})?", text, re.ASCII)
    if not match:
        return None
    *fields, fraction, sign, hours, minutes = match.groups("0")
    offset = timedelta(hours=int(hours), minutes=int(minutes))
    try:
        local_time = datetime(*map(int, fields), int(fraction.ljust(6, "0")))
    except ValueError:
        return None
    return (
        None
        if offset > timedelta(hours=18)
        else local_time + (offset if sign == "-" else -offset)
    )


def test_parse_timestamp_matches_reference_on_fuzzed_input(spark):
    rng, fuzzed_texts = random.Random(0), []
    for _ in range(4000):
        text = rng.choice(READABLE)[0]
        position = rng.randrange(len(text) + 1)
        fuzzed_texts.append(
            text[:position]
            + rng.choice(["", *"0123456789 :-+.TZ\n"])
            + text[position + rng.randrange(2) :]
        )
    parsed_df = create_dataframe(
        spark, "text string", [(text,) for text in fuzzed_texts]
    ).select("text", parse_timestamp("text"))
    assert_rows_equal(
        parsed_df, [(text, _reference_parse_timestamp(text)) for text in fuzzed_texts]
    )


def test_parse_date_accepts_epoch_seconds_when_enabled(spark):
    input_df = create_dataframe(
        spark, "text string", [("1714567890",), ("2024-05-02",), ("+714567890",)]
    )
    dates_df = input_df.select(parse_date("text", epoch_seconds=True))
    assert_rows_equal(dates_df, [(date(2024, 5, 1),), (date(2024, 5, 2),), (None,)])


def test_utc_hour_and_date_key_ignore_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    row = (datetime(1969, 12, 31, 23, 59, 59, 500, timezone.utc), date(2025, 3, 9))
    input_df = create_dataframe(spark, "instant timestamp, day date", [row])
    assert_rows_equal(
        input_df.select(utc_hour("instant"), date_key("day")),
        [(datetime(1969, 12, 31, 23), 20250309)],
    )
