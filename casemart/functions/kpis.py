"""Business definitions for issue KPIs: statuses, clamped durations and age buckets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, greatest, lit, replace, when

# Statuses and event names used in business logic. They must match exactly.
RAISED = "raised"
CLOSED = "closed"
REOPENED = "reopened"

# Placeholders for missing names and dates.
UNKNOWN = "Unknown"
UNKNOWN_DATE = "1900-01-01"
UNKNOWN_DATE_KEY = 19000101


class AgeBucket(NamedTuple):
    """A label for ages up to and including `max_days`. The last bucket has no upper bound."""

    label: str
    max_days: int | None


# Dashboard age buckets in ascending order, and the label for closed issues.
AGE_BUCKETS = (
    AgeBucket("New (<7 Days)", 7),
    AgeBucket("Stale (8-30 Days)", 30),
    AgeBucket("Critical (>30 Days)", None),
)
CRITICAL_BUCKET = AGE_BUCKETS[-1].label
CLOSED_BUCKET = "Closed"


def fill_unknown(name: str) -> Column:
    """Replace nulls in the named column with the `UNKNOWN` placeholder."""
    return coalesce(name, lit(UNKNOWN)).alias(name)


def status_or_default(*candidates: Column | str) -> Column:
    """Return the first non-null status, defaulting to `RAISED`."""
    return coalesce(*candidates, lit(RAISED))


def normalize_dashes(text: Column | str) -> Column:
    """Replace em and en dashes with hyphens."""
    hyphen = lit("-")
    return replace(replace(text, lit("—"), hyphen), lit("–"), hyphen)


def clamped_days(
    start: Column | str, end: Column | str, *, unknown_as_zero: bool = True
) -> Column:
    """Return calendar days from `start` to `end`, clamped to 0 because dates may be entered in reverse order.

    If either date is missing, the result is 0, or null when `unknown_as_zero` is False.
    """
    days = datediff(end, start)
    return (
        greatest(days, lit(0)) if unknown_as_zero else when(days < 0, 0).otherwise(days)
    )


def age_bucket(
    is_open: Column, age_days: Column, buckets: Sequence[AgeBucket] = AGE_BUCKETS
) -> Column:
    """Return the bucket label for an unclamped age. Open issues with a null age get the most urgent bucket."""
    label = when(~is_open, CLOSED_BUCKET)
    for bucket in buckets[:-1]:
        label = label.when(age_days <= bucket.max_days, bucket.label)
    return label.otherwise(buckets[-1].label)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
