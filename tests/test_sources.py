"""Tests for CSV and SQL database sources. Malformed lines and credentials are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from tallyhouse.ingest.history import profile_columns
from tallyhouse.schemas import SOURCE_SCHEMAS
from tallyhouse.session import override_settings
from tallyhouse.sources.csv_export import parse_lines, read_csv_files, write_csv_files
from tests.support import (
    LINES_SCHEMA,
    assert_rows,
    make_df,
    item,
    number_lines,
    order,
    collect_sorted_rows,
)

ORDERS_SCHEMA = SOURCE_SCHEMAS["orders"]
NULL_ROW = (None,) * 7

RECORDS = {
    "8589934592,-1,shipped ,1500.00,cod,2024-03-10 02:30:00,": (
        (
            8589934592,
            -1,
            "shipped ",
            Decimal(1500),
            "cod",
            datetime(2024, 3, 10, 2, 30),
            None,
        )
    ),
    '"1","","a,b",12k,"say ""hi""",0000-00-00 00:00:00,31/07/2023 18:05,extra': (
        (1, None, "a,b", None, 'say "hi"', None, None)
    ),
    "#REF!, 2,back\\,100000000.00,x,1500,2023-02-30 00:00:00": (
        (None, None, "back\\", None, "x", None, None)
    ),
    "99999999999999999999,3": (None, 3, *NULL_ROW[2:]),
    "order_id,user_id,status": (None, None, "status", *NULL_ROW[3:]),
    ",,": NULL_ROW,
    '4,5,"a,""b",,x"y' + ",," * 10_500: (4, 5, 'a,"b', None, 'x"y', None, None),
    "6,7,ship\rped,1.00": (6, 7, "ship\rped", Decimal(1), *NULL_ROW[4:]),
}
FILE_LINES = ["user_id,order_id,swapped", *RECORDS, "", "   "]


def test_parse_lines_maps_columns_by_position_and_nulls_malformed_values(spark):
    parsed_df = parse_lines(
        make_df(spark, LINES_SCHEMA, number_lines("a.csv", FILE_LINES)), ORDERS_SCHEMA
    )
    assert_rows(parsed_df.select(*ORDERS_SCHEMA.names), RECORDS.values())


def test_read_csv_files_matches_parse_lines(spark, tmp_path):
    (tmp_path / "a b+c%.csv").write_text("\r\n".join(FILE_LINES))
    expected = [("a b+c%.csv", *record) for record in RECORDS.values()]
    assert_rows(read_csv_files(spark.read, str(tmp_path), ORDERS_SCHEMA), expected)


@pytest.mark.parametrize("lines_per_piece", [2, 100])
def test_csv_round_trip_preserves_lines(spark, tmp_path, lines_per_piece):
    lines_df = make_df(spark, LINES_SCHEMA, number_lines("x=1:2.csv", FILE_LINES)[::-1])
    with override_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        write_csv_files(lines_df, str(tmp_path), ORDERS_SCHEMA, lines_per_piece)
    expected = [("x=1:2.csv", *record) for record in RECORDS.values()]
    assert_rows(read_csv_files(spark.read, str(tmp_path), ORDERS_SCHEMA), expected)
    parts = [
        f.read_bytes().decode().split("\n")[:-1]
        for f in sorted(tmp_path.glob("*/part-*"))
    ]
    assert [line for part in parts for line in part[1:]] == FILE_LINES[1:]
    assert max(map(len, parts)) <= lines_per_piece + 1


def test_column_profile_distinguishes_missing_empty_and_malformed_values(spark):
    profile_df = profile_columns(
        "orders", make_df(spark, LINES_SCHEMA, number_lines("a.csv", FILE_LINES))
    )
    counts = {name: rest for _, name, *rest in collect_sorted_rows(profile_df)}
    assert counts["user_id"] == [0, 2, 2, 4]
    assert counts["status"] == [1, 1, 0, 6]
    assert counts["updated_at"] == [4, 2, 2, 0]
