"""Custom attribute profiling, used to decide which attributes to promote to columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from casemart.sources.bronze import read_bronze

# Sketches are sized for a 0.8% standard error on distinct counts and a frequency error within 0.2% of the row count.
SKETCH_PRECISION = 14
TRACKED_VALUES = 1000


def profile_attributes(attributes: DataFrame) -> DataFrame:
    """Return each key's row count, approximate distinct count, and most frequent value with its frequency.

    Only fixed-size sketches are shuffled, so a high-cardinality free-text key costs no more than a boolean flag.
    """
    hll_sketch = hll_sketch_agg(xxhash64("attribute_value"), SKETCH_PRECISION)
    profile = attributes.groupBy("attribute_key").agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(hll_sketch).alias("distinct_values"),
        get(expr(f"approx_top_k(attribute_value, 1, {TRACKED_VALUES})"), 0).alias(
            "top"
        ),
        F.min("attribute_value").alias("any_value"),
    )
    # The top-k sketch returns nothing when all values are rare, in which case any value is an acceptable fallback.
    return profile.select(
        "attribute_key",
        "row_count",
        "distinct_values",
        coalesce("top.item", "any_value").alias("top_value"),
        coalesce("top.count", lit(1)).alias("top_count"),
    )


def approx_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality and most frequent value of each custom attribute key."""
    return profile_attributes(read_bronze(spark, data_dir).attributes)
