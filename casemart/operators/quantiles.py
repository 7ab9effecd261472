"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from casemart.operators.joins import lookup
from casemart.operators.sequences import Sequences
from casemart.sources.storage import materialize


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute and checkpoint the `frequency` of each value per group, including nulls.

    If `weight` is given, the frequency is the sum of that column instead of the row count.
    """
    frequency = F.sum(weight) if weight else count("*")
    return materialize(
        df.groupBy(*group_cols, value_col).agg(frequency.alias("frequency"))
    )


def weighted_mean(value_col: str) -> Column:
    """Return an aggregate expression for the mean of a histogram's non-null values."""
    return F.sum(col(value_col) * col("frequency")) / F.sum(
        when(col(value_col).isNotNull(), col("frequency"))
    )


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute `value_count` and the named percentiles per group of a materialized histogram, ignoring nulls.

    Uses the nearest-rank method: the p-th percentile of n values is the k-th smallest, where k = ceil(p * n / 100).
    """
    ranked = Sequences.of(histogram, group_cols, [value_col]).numbered(
        value_col, weight="frequency"
    )
    totals = (
        histogram.filter(col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.sum("frequency").alias("value_count"))
    )
    percentiles = [
        F.min(
            when(col("position") * 100 >= col("value_count") * percent, col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return (
        lookup(ranked, totals, group_cols, "inner")
        .groupBy(*group_cols, "value_count")
        .agg(*percentiles)
    )


def compute_concentration(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Measure how evenly a non-negative integer amount is distributed over the rows of each group.

    Returns `members`, `idle_members` (amount 0), `mean`, `maximum` and the Gini coefficient `gini`.
    The window runs over distinct amounts, so a group with total t has at most sqrt(2t) + 1 rows in it.
    """
    member_count = col("_members")
    amount = col(amount_col)
    histogram = df.groupBy(*group_cols, amount_col).agg(count("*").alias("_members"))
    window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum(member_count).over(window.orderBy(amount_col))
    count_below = cumulative_count - member_count
    count_above = F.sum(member_count).over(window) - cumulative_count
    total = F.sum(amount * member_count).cast("double")
    pairwise_diff_sum = F.sum((amount * member_count).cast("double") * col("_lead"))
    return (
        histogram.withColumn("_lead", count_below - count_above)
        .groupBy(*group_cols)
        .agg(
            F.sum(member_count).alias("members"),
            F.sum(when(amount == 0, member_count).otherwise(0)).alias("idle_members"),
            (total / F.sum(member_count)).alias("mean"),
            F.max(amount).alias("maximum"),
            coalesce(
                try_divide(pairwise_diff_sum, F.sum(member_count) * total), lit(0.0)
            ).alias("gini"),
        )
    )
