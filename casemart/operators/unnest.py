"""Flatten nested records into rows according to field specifications."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

log = logging.getLogger(__name__)

# Path that refers to the array element itself, for arrays of scalars.
ELEMENT = ""


@dataclass(frozen=True)
class ChildSpec:
    """A child array and a mapping from output column names to dotted paths within its elements."""

    array: str
    fields: Mapping[str, str]


def _nested_column(root: str, path: str) -> Column:
    return col(f"{root}.{path}" if path else root)


def project_paths(
    df: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns plus one column per entry of `fields`, which maps names to dotted paths."""
    return df.select(*keep, *(col(path).alias(name) for name, path in fields.items()))


def unnest_children(
    df: DataFrame, keep: Sequence[str], spec: ChildSpec, *, outer: bool = False
) -> DataFrame:
    """Explode a child array into one row per element, including null elements.

    A null or empty array produces no rows, or one row with null child fields if `outer` is set.
    """
    explode = explode_outer if outer else F.explode
    elements = df.select(*keep, explode(spec.array).alias("_element"))
    return elements.select(
        *keep,
        *(
            _nested_column("_element", path).alias(name)
            for name, path in spec.fields.items()
        ),
    )


def find_missing_arrays(df: DataFrame, paths: Mapping[str, str]) -> list[str]:
    """Return the array columns named in `paths` that are missing from `df`."""
    return [array_col for array_col in paths if array_col not in df.columns]


def flatten_children(
    df: DataFrame,
    keep: Sequence[str],
    paths: Mapping[str, str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Flatten several child arrays in one pass into `array_name`, `element_no` and `child_value`.

    `paths` maps each array to the path to extract from its elements. Elements are numbered from 1;
    a null or empty array produces one row numbered 0. Arrays missing from the source are skipped with
    a warning. With `distinct`, parent rows are deduplicated first.
    """
    missing_arrays = find_missing_arrays(df, paths)
    if missing_arrays:
        log.warning(
            "Skipped arrays that the source lacks: %s.", ", ".join(missing_arrays)
        )
    child_structs = [
        struct(
            lit(array_col).alias("array_name"),
            _nested_column(array_col, path).cast("array<string>").alias("_values"),
        )
        for array_col, path in paths.items()
        if array_col not in missing_arrays
    ]
    typed_structs = F.array(*child_structs).cast(
        "array<struct<array_name: string, _values: array<string>>>"
    )
    parents = df.select(*keep, typed_structs.alias("_lists"))
    return (
        (parents.distinct() if distinct else parents)
        .select(*keep, inline("_lists"))
        .select(
            *keep,
            "array_name",
            posexplode_outer("_values").alias("element_no", "child_value"),
        )
        .withColumn("element_no", coalesce(col("element_no") + 1, lit(0)))
    )


def _cast_to_string(value: Column, data_type: DataType) -> Column:
    return (
        to_json(value)
        if isinstance(data_type, (ArrayType, MapType, StructType))
        else value.cast("string")
    )


def struct_to_string_map(df: DataFrame, struct_col: str) -> Column:
    """Convert a struct column to a map of field names to string values."""
    pairs = [
        (lit(field.name), _cast_to_string(col(struct_col)[field.name], field.dataType))
        for field in df.schema[struct_col].dataType
    ]
    return create_map(*(expr for pair in pairs for expr in pair))


def unpivot_attributes(
    df: DataFrame, keep: Sequence[str], attributes_col: str
) -> DataFrame:
    """Unpivot a map or struct into `attribute_key` and `attribute_value` rows, dropping null values.

    Keys come from the data or its schema, so a new attribute adds rows without a code change.
    """
    entries = (
        struct_to_string_map(df, attributes_col)
        if isinstance(df.schema[attributes_col].dataType, StructType)
        else col(attributes_col)
    )
    unpivoted_df = df.select(
        *keep, F.explode(entries).alias("attribute_key", "attribute_value")
    )
    string_value = _cast_to_string(
        col("attribute_value"), unpivoted_df.schema["attribute_value"].dataType
    )
    return unpivoted_df.filter(col("attribute_value").isNotNull()).withColumn(
        "attribute_value", string_value
    )
