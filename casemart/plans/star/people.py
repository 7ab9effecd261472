"""The person dimension and the bridge table from issues to their owners and contributors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit

from casemart.functions.kpis import fill_unknown
from casemart.operators.expectations import concat_matching_names
from casemart.operators.joins import (
    broadcast_if_small,
    broadcast_stored_if_small,
    lookup,
)
from casemart.operators.keys import dense_key
from casemart.operators.rows import union_all
from casemart.sources.bronze import Bronze, read_bronze

# The roles in which a user can appear, in alphabetical order.
ROLES = ("Contributor", "EventActor", "Modifier", "Owner")

_MENTION_COLUMNS = ("source_user_id", "person_name", "email", "role")


def union_owners_and_contributors(bronze: Bronze) -> DataFrame:
    """Union the owner and contributor rows, tagging each with its `role_type`."""
    owners = bronze.owners.withColumn("role_type", lit("Owner"))
    return owners.unionByName(
        bronze.contributors.withColumn("role_type", lit("Contributor"))
    )


def extract_bronze_mentions(bronze: Bronze) -> DataFrame:
    """Extract `source_user_id`, `person_name`, `email` and `role` from every bronze row that references a user."""
    null_email = lit(None).cast("string")
    mention_dfs = [
        union_owners_and_contributors(bronze).select(
            "user_id", "user_name", "user_email", "role_type"
        ),
        bronze.issues.select(
            "modified_by_user_id",
            "modified_by_name",
            "modified_by_email",
            lit("Modifier"),
        ),
        bronze.events.select(
            "triggered_by_user_id", "triggered_by_name", null_email, lit("EventActor")
        ),
    ]
    return union_all(df.toDF(*_MENTION_COLUMNS) for df in mention_dfs).filter(
        col("source_user_id").isNotNull()
    )


def extract_feed_mentions(feed: DataFrame) -> DataFrame:
    """Extract every user reference from the feed's issue versions, with the same schema as `extract_bronze_mentions`."""

    def select_mentions(
        user: Column, role: str, *, has_email: bool = True
    ) -> DataFrame:
        email = col("user.email") if has_email else lit(None).cast("string")
        return feed.select(user.alias("user")).select(
            "user.id", "user.friendly_name", email, lit(role)
        )

    mention_dfs = [
        select_mentions(explode("owners.user"), "Owner"),
        select_mentions(explode("contributors.user"), "Contributor"),
        select_mentions(col("modified_by_user"), "Modifier"),
        select_mentions(explode("events.by"), "EventActor", has_email=False),
    ]
    return union_all(df.toDF(*_MENTION_COLUMNS) for df in mention_dfs).filter(
        col("source_user_id").isNotNull()
    )


def build_person_profiles(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions to one row per user with the max name and email (null if missing) and `known_roles`."""
    # max() on strings requires a sort aggregate, so remove the many duplicates with a hash aggregate first.
    deduplicated = mentions.groupBy("source_user_id", "person_name", "email").agg(
        *(bool_or(col("role") == role).alias(role) for role in ROLES)
    )
    return deduplicated.groupBy("source_user_id").agg(
        F.max("person_name").alias("person_name"),
        F.max("email").alias("email"),
        concat_matching_names({role: bool_or(role) for role in ROLES}).alias(
            "known_roles"
        ),
    )


def with_placeholders(profiles: DataFrame) -> DataFrame:
    """Fill missing names and emails with a placeholder for reporting."""
    return profiles.withColumns(
        {name: fill_unknown(name) for name in ("person_name", "email")}
    )


def build_keyed_profiles(bronze: Bronze) -> DataFrame:
    """Build profiles for all bronze users, assigning a sequential `person_key` in user ID order."""
    return dense_key(
        build_person_profiles(extract_bronze_mentions(bronze)),
        ["source_user_id"],
        "person_key",
    )


def person_dimension(bronze: Bronze) -> DataFrame:
    """Build the person dimension. It is checkpointed, so downstream consumers do not recompute it."""
    return with_placeholders(build_keyed_profiles(bronze))


def person_keys(bronze: Bronze) -> DataFrame:
    """Return only the keys of the person dimension, without reading names or emails."""
    return dense_key(
        extract_bronze_mentions(bronze).select("source_user_id").distinct(),
        ["source_user_id"],
        "person_key",
    )


def people_links(bronze: Bronze, *, issues_known: bool = False) -> DataFrame:
    """Return the distinct non-null (`issue_id`, `user_id`, `role_type`) rows that reference an existing issue.

    Orphaned links are detected from issue IDs alone. If those IDs can be broadcast, the links are shuffled only once.
    Set `issues_known` to skip this check when referential integrity is guaranteed, as it is in silver.
    """
    links = (
        union_owners_and_contributors(bronze)
        .select("issue_id", "user_id", "role_type")
        .dropna()
    )
    if issues_known:
        return links.distinct()
    issue_ids = union_all(
        [
            links.select("issue_id"),
            bronze.issues.select("issue_id", lit(True).alias("is_known")),
        ]
    )
    unmatched_ids = (
        issue_ids.groupBy("issue_id")
        .agg(bool_or("is_known").alias("is_known"))
        .filter("is_known IS NULL")
    )
    return lookup(
        links,
        broadcast_if_small(unmatched_ids.select("issue_id")),
        "issue_id",
        "left_anti",
    ).distinct()


def build_people_bridge(links: DataFrame, people: DataFrame) -> DataFrame:
    """Join the output of `people_links` to `people`, replacing each user ID with its `person_key`."""
    keys = people.select(col("source_user_id").alias("user_id"), "person_key")
    keyed_links = lookup(links, broadcast_stored_if_small(keys), "user_id", "inner")
    return keyed_links.select("issue_id", "person_key", "role_type")


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per user across the owner, contributor, modifier and event actor roles."""
    return person_dimension(read_bronze(spark, data_dir))


def bridge_issue_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the many-to-many bridge table with one row per issue, person and role."""
    bronze = read_bronze(spark, data_dir)
    return build_people_bridge(people_links(bronze), person_keys(bronze))
