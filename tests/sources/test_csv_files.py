import csv
import random

from casemart.sources.csv_files import read_csv, write_csv
from tests.compare import assert_rows_equal
from tests.tables import create_dataframe

SCHEMA = "first string, number int, last string"


def test_csv_round_trip_preserves_strings_and_matches_stdlib_reader(spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", '""', "null", "#note", "x" * 100_000]
    texts += [
        "".join(rng.choices('a ,"\\\r\n\t#é😀', k=rng.randrange(1, 6)))
        for _ in range(1500)
    ]
    rows = [
        (first, number, rng.choice(texts)) for number, first in enumerate(texts)
    ] + [(None, None, None)]

    assert write_csv(
        create_dataframe(spark, SCHEMA, rows), str(tmp_path), "texts", single_file=True
    ) == len(rows)
    assert_rows_equal(read_csv(spark, str(tmp_path), "texts", SCHEMA), rows)
    (csv_path,) = tmp_path.glob("texts/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["first", "number", "last"]
    assert sorted(records) == sorted(
        ["" if cell is None else str(cell) for cell in row] for row in rows
    )
