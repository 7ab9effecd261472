"""Parse delivered files into issue documents.

A file is valid if its body is exactly one JSON object whose `issues` field is an array; each
element is a document. Any other file is treated as entirely malformed and yields no documents.
A type mismatch affects only that field: it is read as null, and the jobs report the document.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exists,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    posexplode_outer,
    transform,
    transform_values,
    when,
    zip_with,
)

from casemart.functions import jsontext
from casemart.operators.rows import with_column_evaluated_once
from casemart.sources.landing import DELIVERY_ORDER
from casemart.sources.schemas import CUSTOM_ATTRIBUTES_FIELD, DOCUMENT_FIELD_TYPES

DELIVERY_COLUMNS = ("delivery_id", "file_path", "landed_at")

# Documents are ordered by delivery, then by position within the file.
DOCUMENT_ORDER = (*DELIVERY_ORDER, "position")


def _malformed_reason(body: Column) -> Column:
    """Return why a body is malformed, or null if it is valid. Only files that fail the typed parse are re-parsed."""
    return (
        when(body.isNull() | jsontext.is_blank(body), "empty")
        .when(~jsontext.is_json(body), "invalid_json")
        .when(_extract_raw_documents(body).isNull(), "no_issues_array")
    )


def _extract_raw_documents(body: Column) -> Column:
    return from_json(body, "issues array<string>")["issues"]


def _parse_documents_permissive(body: Column, document_schema: str) -> Column:
    """Parse the documents of a valid file, reading values that do not match the schema as null."""
    return transform(
        _extract_raw_documents(body),
        lambda raw_json: from_json(raw_json, document_schema),
    )


def parse_files(
    deliveries: DataFrame, document_schema: str = "struct<Id: string>"
) -> DataFrame:
    """Add a `documents` array parsed with `document_schema`, or a `defect` reason for malformed files.

    File validity does not depend on the schema. `is_mistyped` flags valid files with a type mismatch.
    """
    body = col("body")
    parsed_df = with_column_evaluated_once(
        deliveries,
        "_parsed",
        jsontext.parse_object(body, f"issues: array<{document_schema}>"),
    )
    typed_documents = jsontext.get_parsed_member(col("_parsed"), "issues")
    return (
        parsed_df.withColumn(
            "defect", when(typed_documents.isNull(), _malformed_reason(body))
        )
        .withColumn("is_mistyped", typed_documents.isNull() & col("defect").isNull())
        .withColumn(
            "documents",
            when(
                col("is_mistyped"), _parse_documents_permissive(body, document_schema)
            ).otherwise(typed_documents),
        )
        .drop("_parsed")
    )


def _restore_raw_attribute_values(files: DataFrame) -> DataFrame:
    """Re-parse custom attributes in the rare files where the parser reformatted a number or escaped a character."""
    body = col("body")
    documents = col("documents")
    protected_body = jsontext.protect_backslashes(jsontext.protect_numbers(body))

    def with_raw_attributes(document: Column, reparsed: Column) -> Column:
        attributes = document[CUSTOM_ATTRIBUTES_FIELD]
        raw_values = map_values(reparsed[CUSTOM_ATTRIBUTES_FIELD])

        def get_raw_value(key: Column, _: Column) -> Column:
            value = get(
                raw_values, array_position(map_keys(attributes), key).cast("int") - 1
            )
            return jsontext.restore_numbers(jsontext.decode_surrogate_pairs(value))

        return document.withField(
            CUSTOM_ATTRIBUTES_FIELD, transform_values(attributes, get_raw_value)
        )

    has_surrogate_pair = exists(
        documents[CUSTOM_ATTRIBUTES_FIELD],
        lambda attributes: exists(map_values(attributes), jsontext.has_escaped_pair),
    )
    needs_reparse = documents.isNotNull() & (
        has_surrogate_pair | jsontext.has_lossy_number(body)
    )
    restored_documents = zip_with(
        documents,
        _parse_documents_permissive(
            protected_body, f"{CUSTOM_ATTRIBUTES_FIELD} map<string, string>"
        ),
        with_raw_attributes,
    )
    return files.withColumn(
        "documents", when(needs_reparse, restored_documents).otherwise(documents)
    )


def parse_documents(
    deliveries: DataFrame, fields: Collection[str] = DOCUMENT_FIELD_TYPES
) -> DataFrame:
    """Return one row per document, with its delivery columns, `position` in the file and the given fields.

    The parser skips all other fields. A file without documents produces one row with a null position;
    if the file is malformed, that row includes its `defect` and `body`. A document with a type mismatch
    in a requested field has its raw JSON in `body`.
    """
    fields_ddl = ", ".join(f"{name}: {DOCUMENT_FIELD_TYPES[name]}" for name in fields)
    files = parse_files(deliveries, f"struct<{fields_ddl}>")
    if CUSTOM_ATTRIBUTES_FIELD in fields:
        files = _restore_raw_attribute_values(files)

    permissive_schema = f"struct<{fields_ddl}, _corrupt_record: string>"
    reparsed = when(
        col("is_mistyped"), _parse_documents_permissive(col("body"), permissive_schema)
    )
    files = files.select(
        *DELIVERY_COLUMNS,
        "defect",
        when(col("defect").isNotNull(), col("body")).alias("body"),
        reparsed["_corrupt_record"].alias("mistyped"),
        "documents",
    )
    exploded_df = files.select(
        "*", posexplode_outer("documents").alias("position", "document")
    )
    body = coalesce("body", get("mistyped", col("position"))).alias("body")
    return exploded_df.select(
        *DELIVERY_COLUMNS, "defect", body, "position", "document.*"
    )


def get_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the document rows from the output of `parse_documents`."""
    return parsed_df.filter(col("position").isNotNull()).drop("defect", "body")


def get_valid_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per valid delivery from the output of `parse_documents`."""
    is_first_row = coalesce("position", lit(0)) == 0
    return parsed_df.filter(col("defect").isNull() & is_first_row).select(
        *DELIVERY_COLUMNS
    )


def get_malformed_files(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed deliveries and their `reason` from the output of `parse_documents`."""
    return parsed_df.filter(col("defect").isNotNull()).select(
        *DELIVERY_COLUMNS, "body", col("defect").alias("reason")
    )


def get_mistyped_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the documents with a type mismatch from the output of `parse_documents`, with raw JSON in `body`."""
    mistyped_df = parsed_df.filter(col("defect").isNull() & col("body").isNotNull())
    return mistyped_df.select(*DELIVERY_COLUMNS, "position", "body")


def read_documents(
    deliveries: DataFrame, fields: Collection[str] = DOCUMENT_FIELD_TYPES
) -> DataFrame:
    """Return all documents from valid deliveries, including duplicates."""
    return get_documents(parse_documents(deliveries, fields))
