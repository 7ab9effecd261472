"""Shared model helpers: the holdout split and hashed bag-of-words features.

Feature hashing needs no vocabulary and keeps the model size fixed regardless of corpus size.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    dayofmonth,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

FEATURE_COUNT = 1 << 16


def is_held_out(created_date: Column | str) -> Column:
    """Flag issues created on every fifth day of the month, which are held out of training for evaluation."""
    return coalesce(dayofmonth(created_date) % 5 == 0, lit(False))


def words(name: str) -> Column:
    """Tokenize a text column into lowercase words of two or more letters; null yields an empty array."""
    return regexp_extract_all(lower(coalesce(name, lit(""))), lit(r"\p{L}{2,}"), 0)


def text_terms() -> Column:
    """Return the tokens of `title` and `details`. Title tokens are prefixed so they get separate weights."""
    return concat(
        transform(words("title"), lambda word: concat(lit("title:"), word)),
        words("details"),
    )


def category_terms(*names: str) -> Column:
    """Encode each categorical column as one `name=value` term, treating null as its own category."""
    return array(
        *(concat_ws("=", lit(name), col(name).cast("string")) for name in names)
    )


def with_features(df: DataFrame, terms: Column) -> DataFrame:
    """Add `features`, a sparse binary vector of each row's hashed terms."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")
