import json

from casemart.cli import main
from casemart.queries import QUERIES
from tests.tables import write_landing_file, document, serialize_documents


def test_end_to_end_from_json_export_to_sql_on_marts(spark, tmp_path, capsys):
    write_landing_file(
        tmp_path,
        "export.json",
        serialize_documents(
            document("a", DateIdentified="2025-01-01", tags=["urgent"])
        ),
    )
    bronze_dir = str(tmp_path / "bronze")
    mart_dir = str(tmp_path / "marts")

    main(["unpack", str(tmp_path / "export.json"), bronze_dir])
    assert json.loads(capsys.readouterr().out)["src_issues"] == 1
    main(["marts", bronze_dir, mart_dir, "--snapshot", "2025-01-10"])
    assert json.loads(capsys.readouterr().out)["fct_issues"] == 1
    main(
        [
            "sql",
            "SELECT tag_value, age_bucket FROM fct_issues JOIN src_tags USING (issue_id)",
            bronze_dir,
            mart_dir,
        ]
    )
    assert "|urgent   |Stale (8-30 Days)|" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT * FROM src_tags, range(50)",
            bronze_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert json.loads(capsys.readouterr().out) == {"result": 50}
    main(["preview", bronze_dir])
    assert "About a" in capsys.readouterr().out


def test_query_command_writes_parquet_table(spark, awkward_dir, tmp_path, capsys):
    main(["query", "check_mandatory_fields", awkward_dir, str(tmp_path)])
    assert json.loads(capsys.readouterr().out) == {"check_mandatory_fields": 13}
    assert (
        spark.read.parquet(str(tmp_path / "check_mandatory_fields.parquet")).count()
        == 13
    )


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in QUERIES)
