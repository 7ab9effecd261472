"""Incremental upserts into the stored star schema.

Each table gets an initial load from bronze, followed by incremental merges. A merge writes only
the changed keys and is atomic and idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from casemart.functions.kpis import fill_unknown
from casemart.operators.expectations import deduplicate_with_counts
from casemart.operators.joins import lookup
from casemart.operators.keys import dense_key
from casemart.operators.rows import get_latest_records, filter_newer_records, union_all
from casemart.operators.unnest import project_paths
from casemart.plans.bronze.documents import DOCUMENT_ORDER, read_documents
from casemart.plans.bronze.unpack import ROLE_ARRAYS, bronze_table, get_required_fields
from casemart.plans.feed.versions import (
    VERSION_FIELDS,
    VERSION_ORDER,
    get_latest_versions,
    distinct_user_ids,
)
from casemart.plans.star.attributes import ATTRIBUTE_COLUMNS
from casemart.plans.star.departments import build_department_bridge
from casemart.plans.star.issues import (
    STORED_FACT_SCHEMA,
    SUMMARY_COLUMNS,
    enrich_issues,
    enrich_nested_issues,
    with_activity,
    with_current_age,
)
from casemart.plans.star.people import (
    extract_feed_mentions,
    build_keyed_profiles,
    people_links,
    build_person_profiles,
    with_placeholders,
)
from casemart.session import run_concurrently
from casemart.sources.bronze import Bronze, read_bronze_permissive, read_bronze
from casemart.sources.keyed_table import KeyedTable
from casemart.sources.landing import read_deliveries
from casemart.sources.schemas import BRONZE_SCHEMAS
from casemart.sources.storage import exists, materialize, new_work_folder
from casemart.sources.tables import read_table

_ISSUE_MERGE_KEY = ["issue_id"]
_USER_MERGE_KEY = ["source_user_id"]
_VERSION_SCHEMA = "updated_at timestamp, version_id bigint"


def _with_merge_actions(
    df: DataFrame, changes: DataFrame, merge_key: list[str]
) -> DataFrame:
    """Add `merge_action` from `changes` to every row, defaulting to "untouched" for unmatched keys."""
    joined = df.join(
        changes.select(*merge_key, "merge_action"), merge_key, "left"
    ).fillna({"merge_action": "untouched"})
    return joined.select(*df.columns, "merge_action")


class IssueFact:
    """The issue fact table, with one row and one stable `issue_key` per issue id."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        schema = f"issue_key bigint, {STORED_FACT_SCHEMA}, {_VERSION_SCHEMA}, from_feed boolean, position int"
        self.table = KeyedTable(
            spark,
            f"{gold_dir}/fct_issues",
            _ISSUE_MERGE_KEY,
            schema,
            surrogate="issue_key",
        )
        self.set_aside = KeyedTable(
            spark,
            f"{gold_dir}/conflicting_issues",
            _ISSUE_MERGE_KEY,
            BRONZE_SCHEMAS["src_issues"],
        )

    def load(self, bronze: Bronze) -> None:
        """Run the initial load. Ids with conflicting bronze rows are quarantined for manual review."""
        issues = deduplicate_with_counts(
            bronze.issues.dropna(subset=_ISSUE_MERGE_KEY), "issue_id"
        )
        valid_issues = enrich_issues(
            issues.filter(~col("is_contested")).select(*VERSION_FIELDS)
        )
        tasks = {
            "keyed": partial(dense_key, valid_issues, _ISSUE_MERGE_KEY, "issue_key"),
            "set_aside": partial(self.set_aside.upsert, issues.filter("is_contested")),
        }
        self.table.upsert(
            with_activity(
                run_concurrently(tasks)["keyed"],
                events=bronze.events,
                owners=bronze.owners,
            )
        )

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert each issue's latest version unless a newer one is stored. Return the fact with `merge_action`."""
        versions = project_paths(
            feed, VERSION_FIELDS, [*VERSION_ORDER, "owners", "events"]
        )
        incoming = materialize(
            enrich_nested_issues(
                get_latest_records(versions, _ISSUE_MERGE_KEY, VERSION_ORDER)
            )
        )
        changes = filter_newer_records(
            incoming,
            self.table.read_keys(incoming),
            _ISSUE_MERGE_KEY,
            VERSION_ORDER,
            inherit=["issue_key"],
        )
        action = when(col("issue_key").isNull(), "inserted").otherwise("updated")
        changes = self.table.with_keys(changes.withColumn("merge_action", action))
        self.table.upsert(
            changes.withColumns({"from_feed": lit(True), "position": lit(0)})
        )
        return _with_merge_actions(
            self.read().select("issue_key", "issue_id", *SUMMARY_COLUMNS),
            changes,
            _ISSUE_MERGE_KEY,
        )

    def read(self) -> DataFrame:
        """Read the fact table, recomputing all issue ages as of the current snapshot date."""
        return with_current_age(self.table.read())


class PersonDimension:
    """The person dimension, with stable surrogate keys.

    A missing name or e-mail is stored as null, so a placeholder never takes precedence over a real value.
    """

    def __init__(self, spark: SparkSession, gold_dir: str):
        schema = "person_key bigint, source_user_id string, person_name string, email string, known_roles string"
        self.table = KeyedTable(
            spark,
            f"{gold_dir}/dim_person",
            _USER_MERGE_KEY,
            schema,
            surrogate="person_key",
        )

    def load(self, bronze: Bronze) -> None:
        """Run the initial load from bronze."""
        self.table.upsert(build_keyed_profiles(bronze))

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert the users and roles referenced in the feed. Return the dimension with `merge_action`."""
        changes = self.add(extract_feed_mentions(feed))
        return _with_merge_actions(self.read(), changes, _USER_MERGE_KEY)

    def add(self, mentions: DataFrame) -> DataFrame:
        """Upsert profiles built from `mentions`. Return only the new or changed ones, with `merge_action`."""
        incoming = materialize(build_person_profiles(mentions))
        display_values = struct(
            fill_unknown("person_name"), fill_unknown("email"), "known_roles"
        )
        stored = self.table.read_keys(incoming).select(
            *_USER_MERGE_KEY, struct("*", display_values.alias("shown")).alias("stored")
        )
        roles = split(concat_ws(",", "known_roles", "stored.known_roles"), ",")
        merged_columns = {
            "person_key": col("stored.person_key"),
            "person_name": greatest("person_name", "stored.person_name"),
            "email": greatest("email", "stored.email"),
            "known_roles": array_join(sort_array(array_distinct(roles)), ","),
        }
        action = when(col("person_key").isNull(), "inserted").when(
            display_values != col("stored.shown"), "updated"
        )
        changes = (
            incoming.join(stored, _USER_MERGE_KEY, "left")
            .withColumns(merged_columns)
            .withColumn("merge_action", action)
        )
        is_unchanged = struct(*merged_columns).eqNullSafe(
            struct(*(f"stored.{name}" for name in merged_columns))
        )
        changes = self.table.with_keys(changes.filter(~is_unchanged).drop("stored"))
        self.table.upsert(changes)
        return changes

    def read(self) -> DataFrame:
        """Read the dimension for reporting, with placeholders for missing values."""
        return with_placeholders(self.table.read())


class _Bridge(ABC):
    """Base class for bridge tables in which a newer issue version replaces all of that issue's links.

    Each merged issue also has a marker row that holds only its version. The marker remains even if all
    links are deleted, so a stale version cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str, *columns: str):
        self.link = ["issue_id", *columns]
        schema = ", ".join([*(f"{name} string" for name in self.link), _VERSION_SCHEMA])
        self.table = KeyedTable(spark, folder, _ISSUE_MERGE_KEY, schema)

    @abstractmethod
    def _listed(self) -> Column:
        """Return a version's distinct links as an array of structs."""

    def merge(self, feed: DataFrame) -> DataFrame:
        """Replace the links of the issues in the feed. Return all old and new links with `merge_action`."""
        incoming = materialize(get_latest_versions(feed, self._listed().alias("links")))
        old_links = self.read()
        version_markers = self.table.read_keys(incoming).filter(
            col("version_id").isNotNull()
        )
        changes = materialize(
            filter_newer_records(
                incoming, version_markers, _ISSUE_MERGE_KEY, VERSION_ORDER
            )
        )
        new_links = changes.select("issue_id", inline("links")).toDF(*self.link)
        self.table.upsert(
            union_all([new_links, changes.select("issue_id", *VERSION_ORDER)])
        )

        replaced = lookup(old_links, changes, _ISSUE_MERGE_KEY, "left_semi").withColumn(
            "merge_action", lit("deleted")
        )
        link_diff = (
            replaced.unionByName(new_links.withColumn("merge_action", lit("inserted")))
            .groupBy(self.link)
            .agg(
                when(count("*") > 1, "confirmed")
                .otherwise(F.max("merge_action"))
                .alias("merge_action")
            )
        )
        untouched = lookup(
            old_links, changes, _ISSUE_MERGE_KEY, "left_anti"
        ).withColumn("merge_action", lit("untouched"))
        return link_diff.unionByName(untouched)

    def read(self) -> DataFrame:
        """Read the current links, excluding version marker rows."""
        return self.table.read().filter(col("version_id").isNull()).select(self.link)


class PeopleBridge(_Bridge):
    """The bridge table linking issues to their owners and contributors."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        super().__init__(
            spark, f"{gold_dir}/bridge_issue_people", "user_id", "role_type"
        )

    def load(self, bronze: Bronze) -> None:
        """Run the initial load from bronze."""
        self.table.upsert(people_links(bronze))

    def _listed(self) -> Column:
        def build_role_links(role: str, array_column: str) -> Column:
            return transform(
                distinct_user_ids(array_column),
                lambda user_id: struct(user_id.alias("id"), lit(role).alias("role")),
            )

        return concat(
            *(
                build_role_links(role, array_column)
                for role, array_column in ROLE_ARRAYS.items()
            )
        )


class DepartmentBridge(_Bridge):
    """The bridge table linking issues to their departments. The department id, name or both may be null."""

    def __init__(self, spark: SparkSession, gold_dir: str):
        super().__init__(
            spark,
            f"{gold_dir}/bridge_issue_departments",
            "department_type_id",
            "department_name",
        )

    def load(self, bronze: Bronze) -> None:
        """Run the initial load from bronze."""
        self.table.upsert(
            build_department_bridge(bronze.departments.dropna(subset=_ISSUE_MERGE_KEY))
        )

    def _listed(self) -> Column:
        return array_distinct(
            arrays_zip("departments.type.department_type_id", "departments.type.name")
        )


class AttributeFact:
    """The attribute fact table, in which an issue's latest document replaces all of that issue's rows.

    As in the bridges, each merged issue has a marker row (null `attribute_key`) that identifies that document.
    """

    def __init__(self, spark: SparkSession, gold_dir: str):
        schema = f"{BRONZE_SCHEMAS['src_custom_attributes']}, landed_at timestamp, delivery_id bigint, position int"
        self.table = KeyedTable(
            spark, f"{gold_dir}/fct_issue_attributes", _ISSUE_MERGE_KEY, schema
        )

    def load(self, bronze: Bronze) -> None:
        """Run the initial load from bronze."""
        self.table.upsert(bronze.attributes.dropna(subset=_ISSUE_MERGE_KEY).distinct())

    def merge(self, deliveries: DataFrame) -> DataFrame:
        """Replace the attributes of the delivered issues only. Return the updated fact."""
        documents = read_documents(
            deliveries, get_required_fields("src_custom_attributes")
        ).drop("file_path")
        documents_with_id = documents.withColumnRenamed("Id", "issue_id").dropna(
            subset=_ISSUE_MERGE_KEY
        )
        incoming = materialize(
            get_latest_records(documents_with_id, _ISSUE_MERGE_KEY, DOCUMENT_ORDER)
        )
        version_markers = self.table.read_keys(incoming).filter(
            col("attribute_key").isNull()
        )
        changes = filter_newer_records(
            incoming, version_markers, _ISSUE_MERGE_KEY, DOCUMENT_ORDER
        )
        attributes = bronze_table(changes, "src_custom_attributes", ["delivery_id"])
        self.table.upsert(
            union_all([attributes, changes.select("issue_id", *DOCUMENT_ORDER)])
        )
        return self.read()

    def read(self) -> DataFrame:
        """Read the current attributes with their source `delivery_id`, which is null for the initial load."""
        return (
            self.table.read()
            .filter(col("attribute_key").isNotNull())
            .select(*ATTRIBUTE_COLUMNS, "delivery_id")
        )


def _load_and_merge(
    target: (
        IssueFact | PersonDimension | PeopleBridge | DepartmentBridge | AttributeFact
    ),
    bronze: Bronze,
    changes: DataFrame,
) -> DataFrame:
    if target.table.version == 0:
        target.load(bronze)
    return target.merge(changes)


def _ensure_not_star_merged(spark: SparkSession, gold_dir: str) -> None:
    if exists(spark, f"{gold_dir}/merges"):
        raise ValueError(
            f"The marts in {gold_dir} are merged all together; use the star merge for them."
        )


def run_feed_merge(
    spark: SparkSession, bronze_dir: str, feed_dir: str, gold_dir: str
) -> None:
    """Merge the feed into the issue fact, person dimension and bridges independently, without validation.

    Any table that does not exist yet, including the attribute fact, is first loaded from the bronze layer.
    """
    _ensure_not_star_merged(spark, gold_dir)
    bronze = read_bronze_permissive(spark, bronze_dir)
    feed = read_table(spark, feed_dir, "issue_feed")
    targets = [
        target_cls(spark, gold_dir)
        for target_cls in (IssueFact, PersonDimension, PeopleBridge, DepartmentBridge)
    ]
    run_concurrently(
        {
            target.table.folder: partial(_load_and_merge, target, bronze, feed)
            for target in targets
        }
    )
    if (attributes := AttributeFact(spark, gold_dir)).table.version == 0:
        attributes.load(bronze)


def run_attribute_merge(
    spark: SparkSession, bronze_dir: str, input_dir: str, gold_dir: str
) -> None:
    """Merge attributes from delivered files into the attribute fact, running the initial load if needed."""
    _ensure_not_star_merged(spark, gold_dir)
    deliveries = read_deliveries(spark, input_dir, alert_dir=gold_dir)
    _load_and_merge(
        AttributeFact(spark, gold_dir),
        read_bronze_permissive(spark, bronze_dir),
        deliveries,
    )


def gold_issue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the issue fact and merge the feed into it, keeping surrogate keys stable and ages current."""
    fact = IssueFact(spark, new_work_folder(spark, "gold"))
    return _load_and_merge(
        fact, read_bronze(spark, data_dir), read_table(spark, data_dir, "issue_feed")
    )


def dim_person_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the person dimension and upsert the feed's users, keeping surrogate keys stable."""
    people = PersonDimension(spark, new_work_folder(spark, "gold"))
    return _load_and_merge(
        people, read_bronze(spark, data_dir), read_table(spark, data_dir, "issue_feed")
    )


def bridge_people_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the people bridge and apply the feed's reassignments, deleting stale links."""
    bridge = PeopleBridge(spark, new_work_folder(spark, "gold"))
    return _load_and_merge(
        bridge, read_bronze(spark, data_dir), read_table(spark, data_dir, "issue_feed")
    )


def bridge_departments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the department bridge and apply the feed's department changes, deleting stale links."""
    bridge = DepartmentBridge(spark, new_work_folder(spark, "gold"))
    return _load_and_merge(
        bridge, read_bronze(spark, data_dir), read_table(spark, data_dir, "issue_feed")
    )


def attribute_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attribute fact and merge the delivered files into it, including new attribute keys."""
    attributes = AttributeFact(spark, new_work_folder(spark, "gold"))
    return _load_and_merge(
        attributes, read_bronze(spark, data_dir), read_deliveries(spark, data_dir)
    )
