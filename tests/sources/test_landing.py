from datetime import datetime

from casemart.sources.landing import read_deliveries
from tests.compare import assert_rows_equal
from tests.tables import write_landing_file


def test_reads_raw_content_with_path_and_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    write_landing_file(
        landing_dir, "2025/ü [1].json", ' {\r\n"issues": []}\n', at_hour=1
    )
    write_landing_file(landing_dir, "a.json", "first", at_hour=2)
    write_landing_file(landing_dir, "delivery=2/a.json", "again", at_hour=3)
    write_landing_file(landing_dir, "notes.txt", "not an export")

    assert_rows_equal(
        read_deliveries(spark, str(landing_dir)).drop("delivery_id"),
        [
            ("2025/ü [1].json", datetime(2025, 1, 1, 1), ' {\r\n"issues": []}\n'),
            ("a.json", datetime(2025, 1, 1, 2), "first"),
            ("a.json", datetime(2025, 1, 1, 3), "again"),
        ],
    )
    assert_rows_equal(
        read_deliveries(spark, str(landing_dir), ["2025/ü [1].json"]).select(
            "file_path"
        ),
        [("2025/ü [1].json",)],
    )


def test_accepts_single_file_as_landing_path(spark, tmp_path):
    write_landing_file(tmp_path, "export.json", "{}")
    write_landing_file(tmp_path, "other.json", "[]")
    deliveries_df = read_deliveries(spark, str(tmp_path / "export.json"))
    assert_rows_equal(
        deliveries_df.select("file_path", "body"), [("export.json", "{}")]
    )
