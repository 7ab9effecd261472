"""Test source file parsing. The malformed JSON in these tests is synthetic."""

import json
import random

from pyspark.sql.functions import col

from casemart.plans.bronze.documents import (
    get_mistyped_documents,
    parse_documents,
    parse_files,
    read_documents,
)
from casemart.plans.bronze.unpack import bronze_table
from casemart.plans.quality.drift import detect_attribute_drift
from casemart.sources.schemas import BRONZE_SCHEMAS, TABLE_SCHEMAS
from casemart.sources.tables import empty_table
from tests.compare import assert_rows_equal
from tests.tables import (
    document,
    serialize_documents,
    create_dataframe,
    timestamp_at_hour,
)


def _make_deliveries_df(spark, bodies):
    rows = [
        (file_id, f"{file_id}.json", timestamp_at_hour(0), body)
        for file_id, body in enumerate(bodies)
    ]
    return create_dataframe(spark, TABLE_SCHEMAS["issue_files"], rows)


def test_valid_file_requires_single_json_object_with_issues_array(spark):
    bodies_by_defect = {
        None: [
            '{"issues": []}',
            ' \n{"next": null, "issues": [{}]}\r\n',
            '{"\\u0069ssues": [{"Id": "a"}]}',
        ],
        "empty": [None, "", " \t\r\n"],
        "invalid_json": [
            *(
                '{"issues": [{"Id": "a"}',
                '{"issues": []}}',
                '{"issues": []} {"issues": []}',
                '{"issues": []}, {}',
            ),
            *(
                "{'issues': []}",
                '{"issues": [{},]}',
                '{"issues": [], "n": NaN}',
                '{"issues": [], "n": 01}',
            ),
            *(
                '{"issues": [], "text": "a\nb"}',
                '{"issues": [], "text": "\\x"}',
                '\ufeff{"issues": []}',
                "<html>",
            ),
        ],
        "no_issues_array": [
            "null",
            "7",
            '"issues"',
            '[{"issues": []}]',
            '{"Issues": []}',
            '{"issues": {}}',
            "{}",
        ],
    }
    cases = [
        (body, defect) for defect, bodies in bodies_by_defect.items() for body in bodies
    ]
    assert_rows_equal(
        parse_files(_make_deliveries_df(spark, [body for body, _ in cases])).select(
            "body", "defect"
        ),
        cases,
    )


def test_validation_of_fuzzed_files_matches_stdlib_json_parser(spark):
    def is_valid(body):
        try:
            payload = json.loads(body)
        except ValueError:
            return False
        return isinstance(payload.get("issues"), list)

    rng, bodies = random.Random(0), []
    valid_json = json.dumps(
        {
            "issues": [{"Id": "é\n", "n": [-1.5, 0, True, None]}, {"tags": {}}],
            "page": 10,
        }
    )
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        bodies.append(
            valid_json[:pos]
            + rng.choice(["", *"\"'\\/{}[],:.-+e0 \n"])
            + valid_json[pos + rng.randrange(2) :]
        )
    result_df = parse_files(_make_deliveries_df(spark, bodies)).select(
        "body", col("defect").isNull()
    )
    assert_rows_equal(result_df, [(body, is_valid(body)) for body in bodies])


def test_type_mismatch_affects_only_that_field_regardless_of_projection(spark):
    deliveries_df = _make_deliveries_df(
        spark,
        [serialize_documents({"tags": "x", "Id": "a"}, document("b", tags=["y"]))],
    )
    assert_rows_equal(
        parse_documents(deliveries_df, ["Id"]).select("defect", "Id"),
        [(None, "a"), (None, "b")],
    )
    parsed_df = parse_documents(deliveries_df)
    assert_rows_equal(
        parsed_df.select("defect", "Id", "tags"),
        [(None, "a", None), (None, "b", ["y"])],
    )
    assert_rows_equal(
        get_mistyped_documents(parsed_df).select("position", "body"),
        [(0, '{"tags":"x","Id":"a"}')],
    )


def _build_custom_attribute_documents(attributes):
    return [
        f'{{"issues": [{{"Id": "a", "CustomAttributeData": {{"{key}": {value} }}}}]}}'
        for key, value in attributes
    ]


def test_attribute_values_preserve_text_representation(spark):
    numbers = [
        "1.50",
        "1e3",
        "1E+400",
        "-0",
        "-0.0",
        "0.00001",
        "12345678.5",
        "2.5",
        "100.0",
    ]
    numbers += ["9" * 30, "0." + "1" * 20]
    expected_by_json = {
        **{number: number for number in numbers},
        '"1.50, \\"x\\": 2.0] \\u00e9"': '1.50, "x": 2.0] é',
        '""': "",
        '["😀", {"\\ud842\\udfb7": 1.50}]': '["😀",{"𠮷":1.50}]',
        '"[\\"\\\\uD83D\\u005CuDE00\\"]"': '["\\uD83D\\uDE00"]',
        '["\\\\uD83D\\\\uDE00\\\\😀"]': '["\\\\uD83D\\\\uDE00\\\\😀"]',
        "false": "false",
        '[ 1.10, "a b", null, {"z": 1e2, "a": [ ]} ]': '[1.10,"a b",null,{"z":1e2,"a":[]}]',
    }
    deliveries_df = _make_deliveries_df(
        spark,
        _build_custom_attribute_documents(
            [*enumerate(expected_by_json), ("unset", "null")]
        ),
    )
    attributes_df = bronze_table(read_documents(deliveries_df), "src_custom_attributes")
    assert_rows_equal(
        attributes_df,
        [("a", str(key), text) for key, text in enumerate(expected_by_json.values())],
    )


def test_drift_detection_distinguishes_json_types(spark):
    expected_types = {
        "1E+400": "number",
        "-1": "number",
        '"7"': "string",
        '"null"': "string",
        "null": "",
        "[]": "array",
    }
    known_df = empty_table(spark, BRONZE_SCHEMAS["src_custom_attributes"])
    drift_df = detect_attribute_drift(
        _make_deliveries_df(
            spark, _build_custom_attribute_documents(enumerate(expected_types))
        ),
        known_df,
    )
    assert_rows_equal(
        drift_df.select(col("attribute_key").cast("int"), "json_types"),
        enumerate(expected_types.values()),
    )


def test_bronze_tables_match_declared_schemas_even_when_empty(spark):
    documents_df = read_documents(
        _make_deliveries_df(spark, [serialize_documents(document("a"))])
    )
    for name, schema in BRONZE_SCHEMAS.items():
        assert (
            bronze_table(documents_df, name).dtypes == empty_table(spark, schema).dtypes
        )
