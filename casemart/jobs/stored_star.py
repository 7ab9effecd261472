"""A stored star schema that merges changes from both the API feed and delivered files.

A merge writes its changes to a write-ahead log (WAL), upserts the five marts, and finally commits
their versions. An interrupted merge is replayed from the WAL before the next one starts. Readers
use the table versions in the latest commit, so they never see a partial merge.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from casemart.functions.kpis import CLOSED
from casemart.jobs.gated_refresh import run_quality_gate
from casemart.jobs.gold_upserts import (
    AttributeFact,
    DepartmentBridge,
    IssueFact,
    PeopleBridge,
    PersonDimension,
)
from casemart.jobs.marts import export_marts, count_exported_links, read_mart
from casemart.operators.joins import broadcast_stored_if_small, lookup
from casemart.operators.keys import dense_key
from casemart.operators.rows import get_latest_records, filter_newer_records, union_all
from casemart.plans.bronze.documents import (
    get_documents,
    get_malformed_files,
    get_mistyped_documents,
    parse_documents,
)
from casemart.plans.bronze.unpack import bronze_table
from casemart.plans.feed.changes import (
    CHANGE_ORDER,
    feed_to_changes,
    documents_to_changes,
    with_failed_rules,
)
from casemart.plans.star.attributes import build_attribute_fact
from casemart.plans.star.departments import build_department_bridge
from casemart.plans.star.issues import (
    enrich_issues,
    enrich_nested_issues,
    build_issue_fact,
    with_activity,
)
from casemart.plans.star.people import (
    extract_bronze_mentions,
    build_people_bridge,
    people_links,
)
from casemart.session import run_concurrently
from casemart.sources.bronze import Bronze
from casemart.sources.journal import Journal
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import DELIVERY_KEY, read_deliveries
from casemart.sources.schemas import (
    DOCUMENT_FIELD_TYPES,
    MISTYPED_TABLE,
    QUARANTINE_TABLE,
    TABLE_SCHEMAS,
)
from casemart.sources.storage import (
    exists,
    literal_pattern,
    glob_paths,
    materialize,
    read_text,
    scratch,
    stage,
    new_work_folder,
    write_text,
)
from casemart.sources.tables import read_table_as_stored

INVALID_CHANGES_TABLE = "quarantined_changes"
_ISSUE_MERGE_KEY = ["issue_id"]


def _prune_for_facts_and_bridges(changes: DataFrame) -> DataFrame:
    """Add `issue_id` and drop the large columns and non-closing events that no fact or bridge needs."""
    closing_events = F.filter("events", lambda event: event["event"] == CLOSED)
    return changes.drop("Details", "tags", "attachments").withColumns(
        {"issue_id": col("Id"), "events": closing_events}
    )


class StarSchemaStore:
    """The five upserted marts under one folder."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        self.spark, self.folder = spark, gold_dir
        self.people = PersonDimension(spark, gold_dir)
        self.fact = IssueFact(spark, gold_dir)
        self.links = PeopleBridge(spark, gold_dir)
        self.departments = DepartmentBridge(spark, gold_dir)
        self.attributes = AttributeFact(spark, gold_dir)
        self.tables = [
            mart.table
            for mart in (
                self.people,
                self.fact,
                self.links,
                self.departments,
                self.attributes,
            )
        ]

    @property
    def merges(self) -> int:
        """The number of committed loads and merges."""
        return len(glob_paths(self.spark, self.folder, "merges/[0-9]*.json"))

    def load(self, silver: Bronze) -> None:
        """Run the initial load, with one fact row per non-null issue id. An interrupted load is safe to retry."""

        def load_fact() -> None:
            issues_with_id = silver.issues.dropna(subset=_ISSUE_MERGE_KEY).drop(
                "details", "modified_by_name", "modified_by_email"
            )
            keyed_issues = dense_key(
                enrich_issues(issues_with_id), _ISSUE_MERGE_KEY, "issue_key"
            )
            self.fact.table.upsert(
                with_activity(keyed_issues, events=silver.events, owners=silver.owners)
            )

        run_concurrently(
            {
                "fact": load_fact,
                "people": partial(self.people.load, silver),
                **self._child_writes(silver),
            }
        )
        self._record()

    def merge(self, changes: DataFrame, journal: Journal) -> None:
        """Merge validated changes, upserting each issue's latest change if it is newer than the stored state.

        `changes` is read more than once, and every change contributes to the person dimension.
        New issues and people are assigned the next surrogate keys, in id order.
        """
        if exists(self.spark, f"{self._note_path()}/_SUCCESS"):
            self._apply_note(journal)

        def prepare_upserts() -> DataFrame:
            incoming = stage(
                get_latest_records(
                    _prune_for_facts_and_bridges(changes),
                    _ISSUE_MERGE_KEY,
                    CHANGE_ORDER,
                )
            )
            stored = self.fact.table.read_keys(incoming)
            return self.fact.table.with_keys(
                filter_newer_records(
                    incoming,
                    stored,
                    _ISSUE_MERGE_KEY,
                    CHANGE_ORDER,
                    inherit=["issue_key"],
                )
            )

        mentions = extract_bronze_mentions(Bronze(partial(bronze_table, changes)))
        upserts = run_concurrently(
            {"winners": prepare_upserts, "people": partial(self.people.add, mentions)}
        )["winners"]
        wal_entry = upserts.withColumn("Details", lit("")).drop("issue_id")
        wal_entry.write.parquet(self._note_path(), "overwrite", compression="zstd")
        self._apply_note(journal)

    def marts(self) -> dict[str, DataFrame]:
        """Return the marts as of the last committed merge, using the export schemas."""
        snapshot = StarSchemaStore(self.spark, self.folder)
        if merge_count := self.merges:
            for table, version in zip(
                snapshot.tables,
                json.loads(read_text(self.spark, self._record_path(merge_count))),
            ):
                table.as_of = version
        people = materialize(snapshot.people.read())
        return {
            "dim_person": people,
            "fct_issues": build_issue_fact(
                snapshot.fact.read().withColumn("is_orphaned", col("owner_count") == 0),
                people,
            ),
            "bridge_issue_people": build_people_bridge(snapshot.links.read(), people),
            "bridge_issue_departments": snapshot.departments.read(),
            "fct_issue_attributes": build_attribute_fact(snapshot.attributes.read()),
        }

    def _child_writes(self, bronze: Bronze, clear: DataFrame | None = None) -> dict:
        """Build the upsert tasks for the child tables.

        Every child row has a parent issue, because it passed the quality gate or was unpacked from that issue.
        """
        return {
            "links": partial(
                self.links.table.upsert, people_links(bronze, issues_known=True), clear
            ),
            "departments": partial(
                self.departments.table.upsert,
                build_department_bridge(bronze.departments),
                clear,
            ),
            "attributes": partial(
                self.attributes.table.upsert, bronze.attributes, clear
            ),
        }

    def _apply_note(self, journal: Journal) -> None:
        upserts = self.spark.read.parquet(literal_pattern(self._note_path()))
        issues = bronze_table(
            upserts, "src_issues", ["issue_key", *CHANGE_ORDER, "owners", "events"]
        )

        def check_modifiers() -> None:
            modifiers = (
                issues.select(col("modified_by_user_id").alias("source_user_id"))
                .dropna()
                .distinct()
            )
            unknown_modifiers = modifiers.join(
                self.people.table.read_keys(modifiers), "source_user_id", "left_anti"
            )
            journal.alert("unknown_modifiers", unknown_modifiers.count())

        write_tasks = self._child_writes(
            Bronze(partial(bronze_table, upserts)), clear=issues
        )
        write_tasks["fact"] = partial(
            self.fact.table.upsert, enrich_nested_issues(issues)
        )
        run_concurrently({**write_tasks, "check": check_modifiers})
        self._record()

    def _note_path(self) -> str:
        return f"{self.folder}/changes/{self.merges + 1:08d}"

    def _record_path(self, merge_number: int) -> str:
        return f"{self.folder}/merges/{merge_number:08d}.json"

    def _record(self) -> None:
        write_text(
            self.spark,
            self._record_path(self.merges + 1),
            json.dumps([table.version for table in self.tables]),
        )


def validate_changes(changes: DataFrame, journal: Journal) -> DataFrame:
    """Return the valid changes and quarantine the rest, alerting on newly quarantined rows."""
    validated = with_failed_rules(changes)
    is_valid = col("failed_rules") == ""
    document = to_json(struct(*DOCUMENT_FIELD_TYPES)).alias("document")
    invalid = (
        validated.filter(~is_valid)
        .select(*CHANGE_ORDER, "failed_rules", document)
        .distinct()
    )
    table = KeyedTable(
        journal.spark,
        f"{journal.folder}/{INVALID_CHANGES_TABLE}",
        ["version_id", "from_feed"],
        invalid.schema,
    )
    journal.alert(INVALID_CHANGES_TABLE, table.insert_new(invalid))
    return validated.filter(is_valid).drop("failed_rules")


def _read_changes(
    spark: SparkSession, feed_dir: str | None, input_dir: str | None, journal: Journal
) -> DataFrame:
    """Read the valid changes from the given sources. Malformed files are quarantined."""
    sources = (
        [feed_to_changes(read_table_as_stored(spark, feed_dir, "issue_feed"))]
        if feed_dir
        else []
    )
    if input_dir:
        parsed = stage(
            parse_documents(read_deliveries(spark, input_dir, alert_dir=journal.folder))
        )
        sources.append(documents_to_changes(get_documents(parsed)))
        errors_by_table = {
            QUARANTINE_TABLE: get_malformed_files(parsed),
            MISTYPED_TABLE: get_mistyped_documents(parsed),
        }
        for name, df in errors_by_table.items():
            table = KeyedTable(
                spark, f"{journal.folder}/{name}", DELIVERY_KEY, TABLE_SCHEMAS[name]
            )
            journal.alert(name, table.insert_new(df))
    return validate_changes(union_all(sources), journal)


def run_star_merge(
    spark: SparkSession,
    gold_dir: str,
    *,
    bronze_dir: str | None = None,
    feed_dir: str | None = None,
    input_dir: str | None = None,
) -> None:
    """Merge the API feed, delivered files or both into the five stored marts.

    Each issue keeps its latest valid state, regardless of source or merge order. A new star schema is
    initialized from the rows in `bronze_dir` that pass the quality gate, or starts empty without it.
    """
    store = StarSchemaStore(spark, gold_dir)
    journal = Journal(spark, gold_dir)
    with journal.stage("merge"), scratch(spark):
        tasks = {}
        if bronze_dir and not store.merges:
            tasks["load"] = lambda: store.load(
                run_quality_gate(spark, bronze_dir, f"{gold_dir}/silver")
            )
        if feed_dir or input_dir:
            tasks["changes"] = partial(
                _read_changes, spark, feed_dir, input_dir, journal
            )
        if (changes := run_concurrently(tasks).get("changes")) is not None:
            store.merge(changes, journal)


def run_gold_export(
    spark: SparkSession,
    gold_dir: str,
    mart_dir: str,
    *,
    single_file: bool = False,
    report_names: bool = False,
) -> dict[str, int]:
    """Export the five upserted marts as CSV. Return the row count per mart."""
    store = StarSchemaStore(spark, gold_dir)
    if not exists(spark, gold_dir):
        raise FileNotFoundError(gold_dir)
    return export_marts(
        store.marts(), mart_dir, single_file=single_file, report_names=report_names
    )


def read_exported_issues(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Read each exported issue with its measures, resolved person keys, and department and attribute row counts."""
    people = materialize(read_mart(spark, mart_dir, "dim_person").drop("email"))
    modifiers = people.toDF(
        "modified_by_person_key", "modifier_id", "modifier_name", "modifier_roles"
    )
    user_ids = broadcast_stored_if_small(people.select("person_key", "source_user_id"))
    issue_users = lookup(
        read_mart(spark, mart_dir, "bridge_issue_people"),
        user_ids,
        "person_key",
        "inner",
    )
    users_by_role = issue_users.groupBy("issue_id").pivot(
        "role_type", ["Owner", "Contributor"]
    )
    users_by_role = users_by_role.agg(
        array_join(sort_array(collect_list("source_user_id")), ",")
    )
    measures = (
        "issue_key",
        "current_status",
        "owner_count",
        "days_to_resolve",
        "issue_age_days",
        "age_bucket",
    )
    fill_values = {
        "owner_ids": "",
        "contributor_ids": "",
        "department_links": 0,
        "attribute_rows": 0,
    }
    return (
        lookup(
            read_mart(spark, mart_dir, "fct_issues"),
            broadcast_stored_if_small(modifiers),
            "modified_by_person_key",
        )
        .join(
            users_by_role.toDF("issue_id", "owner_ids", "contributor_ids"),
            "issue_id",
            "left",
        )
        .join(
            count_exported_links(spark, mart_dir, "department_links", "attribute_rows"),
            "issue_id",
            "left",
        )
        .fillna(fill_values)
        .select(
            "issue_id",
            *measures,
            *modifiers.columns[1:],
            *fill_values,
            "modified_by_person_key",
        )
    )


def all_sources_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and files into the quality-gated marts and return each exported issue with its `origin`."""
    gold_dir = new_work_folder(spark, "star")
    run_star_merge(
        spark, gold_dir, bronze_dir=data_dir, feed_dir=data_dir, input_dir=data_dir
    )
    run_gold_export(spark, gold_dir, f"{gold_dir}/marts")
    changed = (
        IssueFact(spark, gold_dir).table.read().filter(col("from_feed").isNotNull())
    )
    origins = changed.select(
        "issue_id", when(col("from_feed"), "feed").otherwise("file").alias("origin")
    )
    return (
        read_exported_issues(spark, f"{gold_dir}/marts")
        .join(origins, "issue_id", "left")
        .fillna({"origin": "bronze"})
    )
