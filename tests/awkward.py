"""Generate a small issue tracker dataset that covers data quality edge cases.

All data is synthetic, including the people and the deliberately malformed files. Values are sampled
from small pools to produce repeated IDs, duplicate rows, timestamp ties and orphaned child rows.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from tests.tables import timestamp_at_hour

# One hot key accounts for a third of the rows. The last two IDs sort differently in UTF-8 than in UTF-16.
ISSUE_IDS = ["hot"] * 12 + [f"i{i}" for i in range(20)] + ["I1", "", "～", "\U0001f600"]
USER_IDS = (
    ["queue"] * 5 + [f"u{i}" for i in range(8)] + ["U1", "", None, "～", "\U0001f600"]
)
NAMES = [None, None, "", "Ada", "ada ", "Unknown", "Zoë"]
EMAILS = [None, None, None, "a@example.org", "A@example.org", "b@example.org"]
TEXTS = [
    None,
    "",
    " \t",
    "Printer — jams – again",
    'Say "no", twice\\',
    "one\r\ntwo\rthree\n",
    " padded ",
    "null",
]
TYPES = [None, "issue", "incident", "risk_event", "risk_event", "Unknown"]
STATUSES = [
    None,
    "",
    "open",
    "on_hold",
    "closed",
    "closed",
    "closed",
    "Closed",
    "closed ",
]
EVENTS = [
    None,
    "",
    "raised",
    "raised",
    "open",
    "open",
    "in_review",
    "closed",
    "closed",
    "Closed",
    "reopened",
]
DEPARTMENTS = [None, "", "Unknown", "Legal", "legal", "Finance", "Finance"]
FLAGS = [None, True, False]
ATTRIBUTE_KEYS = [
    "severity",
    "Severity",
    "loss_amount",
    "accounts_affected",
    "board_notified",
    "it's",
    "a.b",
    "",
]
ATTRIBUTE_TEXTS = [
    "",
    "critical",
    "low",
    "12",
    "12\n",
    "-7.5",
    "1e3",
    "true",
    "TRUE",
    "9" * 19,
]
ATTRIBUTE_VALUES = [
    None,
    "",
    "critical",
    "12",
    "null",
    12,
    -7.5,
    True,
    [],
    [1, None, "é"],
    {"b": {"c": None}, "a": 1},
]
UNREADABLE_TIMES = [
    None,
    "",
    "n/a",
    "12:30",
    "2025",
    "2025-02-30",
    "1735689600",
    " 2025-01-05",
    "2025-01-05\n",
]
MALFORMED_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    '{"issues": 3}',
    '{"issues": [{"Id": "i1"',
    '{"issues": []} x',
]

# Non-nullable columns.
REQUIRED_COLUMNS = {
    *(
        "issue_id",
        "attribute_key",
        "attribute_value",
        "delivery_id",
        "file_path",
        "landed_at",
    ),
    *(
        "version_id",
        "updated_at",
        "visible_at",
        "run_id",
        "cutoff_at",
        "attempt",
        "run_status",
    ),
}


class _RandomDataGenerator(random.Random):
    def time_text(self) -> str | None:
        ts = timestamp_at_hour(self.randrange(200) * 12 - 1)
        timestamp_strings = [
            str(int(ts.timestamp() * 1000)),
            f"{ts:%Y-%m-%d}",
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
            f"{ts:%Y-%m-%d %H:%M:%S}.25",
            f"{ts:%Y-%m-%dT%H:%M:%S}-05:30",
            "2025-02-01",
            self.choice(UNREADABLE_TIMES),
        ]
        return self.choice(timestamp_strings)

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def array(self, element_factory: Callable[[], object]) -> list | None:
        return self.maybe(
            [self.maybe(element_factory()) for _ in range(self.randrange(4))]
        )

    def record(self, **pools) -> dict:
        return {
            name: pool() if callable(pool) else self.choice(pool)
            for name, pool in pools.items()
        }

    def table(self, count: int, **pools) -> list[dict]:
        rows = [self.record(**{"issue_id": ISSUE_IDS, **pools}) for _ in range(count)]
        return rows + self.sample(rows, count // 5)

    def document(self) -> dict:
        def make_user() -> dict | None:
            return self.maybe(
                self.record(Id=USER_IDS, FriendlyName=NAMES, Email=EMAILS)
            )

        def make_department() -> dict | None:
            return self.maybe(
                self.record(DepartmentTypeId=[None, "d1", "d2"], Name=DEPARTMENTS)
            )

        def make_timestamp() -> str | int | None:
            text = self.time_text()
            return int(text) if text and text.isdigit() else text

        fields = self.record(
            Id=[*ISSUE_IDS, None, None],
            Title=TEXTS,
            Type=TYPES,
            RaisedAtTimestamp=make_timestamp,
            DateIdentified=make_timestamp,
            DateOccurred=make_timestamp,
            ImpactsCustomer=FLAGS,
            IsExternalIssue=FLAGS,
            issueStatus=lambda: self.maybe(self.record(Status=STATUSES)),
            modifiedByUser=make_user,
            owners=lambda: self.array(lambda: {"user": make_user()}),
            contributors=lambda: self.array(lambda: {"user": make_user()}),
            departments=lambda: self.array(lambda: {"type": make_department()}),
            tags=lambda: self.array(lambda: self.choice(TEXTS)),
            attachments=lambda: self.array(
                lambda: self.record(file_name=TEXTS, size_bytes=[None, -1, 1 << 40])
            ),
            events=lambda: self.array(
                lambda: self.record(
                    event=EVENTS, timestamp=make_timestamp, by=make_user, carrier=NAMES
                )
            ),
            CustomAttributeData=lambda: self.maybe(
                {
                    key: self.choice(ATTRIBUTE_VALUES)
                    for key in self.sample(ATTRIBUTE_KEYS, self.randrange(4))
                }
            ),
            title=[None, "not the title"],
        )
        return dict(self.sample(list(fields.items()), len(fields) - self.randrange(4)))

    def delivery(self, delivery_id: int) -> dict:
        payload = {
            "page": 1,
            "issues": [self.document() for _ in range(self.randrange(5))],
        }
        valid_json = json.dumps(
            payload,
            indent=self.choice([None, 2]),
            ensure_ascii=self.choice([True, False]),
        )
        return {
            "delivery_id": delivery_id,
            "file_path": self.choice(
                ["hot.json"] * 3 + ["a.json", "A.json", "ä b/c=1.json", "d.json", ""]
            ),
            "landed_at": timestamp_at_hour(
                self.choice([0, 0, 0.5, 0.5, 1, 23.99, 24, 50])
            ),
            "body": (
                MALFORMED_BODIES[delivery_id]
                if delivery_id < len(MALFORMED_BODIES)
                else valid_json
            ),
        }

    def version(self, version_id: int) -> dict:
        def make_user() -> dict | None:
            return self.maybe(
                self.record(
                    id=[*USER_IDS, "a-new", "z-new"], friendly_name=NAMES, email=EMAILS
                )
            )

        updated_hour = self.randrange(60) * 10
        return self.record(
            version_id=[version_id],
            issue_id=[*ISSUE_IDS[:22], "a-new", "z-new"],
            updated_at=[timestamp_at_hour(updated_hour)],
            visible_at=[
                timestamp_at_hour(updated_hour + delay) for delay in (0, 10, 100)
            ],
            title=TEXTS,
            issue_type=TYPES,
            raised_at_timestamp=self.time_text,
            date_identified=self.time_text,
            date_occurred=self.time_text,
            impacts_customer=FLAGS,
            issue_status=lambda: self.maybe(self.record(status=STATUSES)),
            modified_by_user=make_user,
            owners=lambda: self.array(lambda: {"user": make_user()}),
            contributors=lambda: self.array(lambda: {"user": make_user()}),
            tags=lambda: self.array(lambda: self.choice(TEXTS)),
            events=lambda: self.array(
                lambda: self.record(
                    event=EVENTS, timestamp=self.time_text, by=make_user
                )
            ),
            custom_attribute_data=lambda: self.maybe(
                self.record(
                    severity=[None, "", "critical"],
                    accounts_affected=[None, -3],
                    board_notified=FLAGS,
                )
            ),
        )


def make_null_tables() -> dict[str, list[dict]]:
    """Return the tables from `make_edge_case_tables` with every nullable column left null."""
    return {
        table: [
            {name: row[name] for name in row.keys() & REQUIRED_COLUMNS} for row in rows
        ]
        for table, rows in make_edge_case_tables().items()
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    user_pools = {"user_id": USER_IDS, "user_name": NAMES, "user_email": EMAILS}
    versions = [generator.version(version_id) for version_id in range(60)]
    identical_event_sequences = [
        {"issue_id": issue_id, "event_name": name, "event_timestamp": f"2025-01-0{day}"}
        for issue_id in ("twin-1", "twin-2")
        for day, name in enumerate(["raised", "open", "closed", "closed"], start=1)
    ]
    return {
        "src_issues": generator.table(
            36,
            title=TEXTS,
            issue_type=TYPES,
            created_at=generator.time_text,
            date_identified=generator.time_text,
            date_occurred=generator.time_text,
            details=TEXTS,
            impacts_customer=FLAGS,
            is_external_issue=FLAGS,
            source_status=STATUSES,
            modified_by_user_id=USER_IDS,
            modified_by_name=NAMES,
            modified_by_email=EMAILS,
        )
        + [
            {"issue_id": "bare"},
            {"issue_id": "newest", "created_at": "2025-08-31T23:30:00Z"},
        ],
        "src_owners": generator.table(40, **user_pools)
        + [{"issue_id": "bare", "user_id": "loner"}],
        "src_contributors": generator.table(30, **user_pools),
        "src_departments": generator.table(
            40, department_type_id=[None, "d1", "d2"], department_name=DEPARTMENTS
        ),
        "src_tags": generator.table(30, tag_value=TEXTS),
        "src_attachments": generator.table(
            30, file_name=TEXTS, file_size=[None, -1, 0, 1 << 40], file_source=NAMES
        ),
        "src_events": identical_event_sequences
        + generator.table(
            200,
            event_name=EVENTS,
            event_timestamp=generator.time_text,
            triggered_by_user_id=USER_IDS,
            triggered_by_name=NAMES,
            carrier=[None, "Unknown", "web", "mail"],
        ),
        "src_custom_attributes": generator.table(
            120, attribute_key=ATTRIBUTE_KEYS[:-1], attribute_value=ATTRIBUTE_TEXTS
        ),
        "issue_files": [generator.delivery(delivery_id) for delivery_id in range(40)],
        "issue_feed": versions + generator.sample(versions, 10),
        "pull_runs": [
            generator.record(
                run_id=[run_id],
                cutoff_at=[timestamp_at_hour(cutoff) for cutoff in range(60, 450, 30)],
                attempt=[1],
                run_status=["succeeded", "succeeded", "Succeeded", "failed", "running"],
            )
            for run_id in range(20)
        ],
    }
