"""Check that the CSV readers preserve synthetic text containing quotes, delimiters and special characters."""

import random

import pytest

from blackspot.operators.records import find_malformed_lines
from blackspot.schema import ACCIDENT_COLUMNS, CSV_LINE_SCHEMA
from blackspot.sources.exports import read_exports, unpack_exports
from tests.building import make_csv_archive, csv_line, make_dataframe
from tests.comparing import assert_same_rows

TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    " ",
    "\t",
    "#",
    "'",
    "a",
    "é",
    "é",
    "🚗",
    "\xa0",
    " ",
    "null",
    "\0",
]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(12)

    def make_field() -> str | None:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4))) or None

    return [
        (
            f"{make_field() or ''}{i}",
            *(make_field() for _ in range(rng.choice([45, 45, 3, 60]))),
        )
        for i in range(500)
    ]


@pytest.fixture(scope="module")
def lines(spark, records):
    archive = make_csv_archive(
        {"hostile.csv": [csv_line(dict(enumerate(record))) for record in records]}
    )
    return make_dataframe(spark, archive, CSV_LINE_SCHEMA)


def test_fields_round_trip_through_csv(spark, records, lines, tmp_path):
    unpack_exports(lines, str(tmp_path / "csv"))
    n_columns = len(ACCIDENT_COLUMNS)
    expected = [(*record, *n_columns * [None])[:n_columns] for record in records]
    assert_same_rows(read_exports(spark, str(tmp_path / "csv")), expected)


def test_field_counts_match_written_records(records, lines):
    expected = [(line_no, len(record)) for line_no, record in enumerate(records, 2)]
    assert_same_rows(
        find_malformed_lines(lines).select("line_no", "n_fields"), expected
    )
