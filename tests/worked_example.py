"""Sample dataset of four issues, small enough to calculate every report by hand. All timestamps are in 2025.

    issue  type      status   occurred  identified  created  last closed  owners   departments
    a      incident  closed   Jan 24    Jan 28      Jan 30   Feb 2        ann      Legal, Risk
    b      incident  open     Jan 22    Jan 20      Jan 31   Jan 30       ann, bo  Legal
    c      -         -        -         -           Feb 1    -            -        -
    d      incident  closed   -         Feb 2       Feb 2    -            (no id)  Risk

The snapshot date is February 2. Days to identify are 4, -2, -, -; days to resolve 5, 10, -, -; ages 5, 13, -, 0.
"""

from __future__ import annotations

from datetime import date, datetime

from tests.tables import serialize_documents, timestamp_at_hour, version


def parse_date(month_day: str) -> date:
    return date.fromisoformat(f"2025-{month_day}")


def parse_timestamp(month_day_time: str) -> datetime:
    return datetime.fromisoformat(f"2025-{month_day_time}")


def _build_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(["issue_id", *columns.split()], row)) for row in rows]


TABLES = {
    "src_issues": _build_rows(
        "issue_type source_status date_occurred date_identified created_at impacts_customer",
        ("a", "incident", "closed", "2025-01-24", "2025-01-28", "2025-01-30", True),
        ("b", "incident", "open", "2025-01-22", "2025-01-20", "2025-01-31", True),
        ("c", None, None, None, "n/a", "2025-01-31T23:00:00-02:00"),
        ("d", "incident", "closed", None, "2025-02-02", "2025-02-02"),
    ),
    "src_owners": _build_rows(
        "user_id user_name user_email",
        ("a", "ann", "Ann", "desk@example.org"),
        ("b", "ann", "Anne"),
        ("b", "ann", "Anne"),
        ("b", "bo", "Bo", "desk@example.org"),
        ("d",),
    ),
    "src_contributors": _build_rows("user_id", ("c", "bo")),
    "src_departments": _build_rows(
        "department_type_id department_name",
        ("a", "1", "Legal"),
        ("a", "1", "Legal"),
        ("a", "2", "Risk"),
        ("b", "3", "Legal"),
        ("d", "2", "Risk"),
        ("gone",),
    ),
    "src_tags": _build_rows(
        "tag_value", ("a", "vip"), ("a", "vip"), ("b", "vip"), ("c",)
    ),
    "src_attachments": _build_rows(
        "attachment_id file_size file_source",
        ("a", "1", 10, "mail"),
        ("a", "1", 10, "mail"),
        ("d", "1", 30, "mail"),
        ("b", "2", -1, "mail"),
        ("gone", "3", 5),
    ),
    "src_custom_attributes": _build_rows(
        "attribute_key attribute_value",
        ("a", "accounts_affected", "9"),
        ("a", "accounts_affected", "10"),
        ("b", "board_notified", "TRUE"),
    ),
    "src_events": _build_rows(
        "event_name event_timestamp triggered_by_user_id",
        ("a", "raised", "2025-01-30", "ann"),
        ("a", "closed", "2025-01-31", "bo"),
        ("a", "closed", "2025-01-31", "bo"),
        ("a", "reopened", "2025-02-01", "ann"),
        ("a", "closed", "2025-02-02", "ann"),
        ("b", "open", "2025-01-27", "ann"),
        ("b", "open", "2025-01-28", "ann"),
        ("b", "closed", "2025-01-30", "bo"),
        ("c", "open", "2025-02-01"),
        ("d", "closed", "soon"),
    ),
    "issue_feed": [
        version(1, "a", 0, ["ann"]),
        version(2, "a", 24, ["ann", "ann"]),
        version(3, "a", 48, ["cy"]),
        version(
            4, "a", 48, ["bo"], issue_status={"status": "closed"}, impacts_customer=True
        ),
        version(5, "b", 0, ["bo"], impacts_customer=True),
        version(5, "b", 0, ["bo"], impacts_customer=True),
    ],
    "issue_files": [
        {
            "delivery_id": 1,
            "file_path": "1.json",
            "landed_at": timestamp_at_hour(0),
            "body": serialize_documents({"Id": "a"}, {"Id": None}),
        },
        {
            "delivery_id": 2,
            "file_path": "2.json",
            "landed_at": timestamp_at_hour(24),
            "body": serialize_documents({"Id": "b", "sla": 1}, {}),
        },
    ],
}
