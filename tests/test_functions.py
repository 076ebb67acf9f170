"""Tests that compare column expressions with Python's decimal, csv and datetime modules."""

import csv
import io
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from sluiceway.functions import csv_text, numbers, times
from sluiceway.functions.cells import MISSING_MARKERS, is_blank, is_missing
from tests.support import make_timestamp, collect_sorted_rows, table

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

EDGE_NUMBERS = [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808.9",
    "9007199254740993.0",
    "9.007199254740993e15",
    "0.99999999999999999999999999999999999999999",
    "1000000000000000000000000e-10",
    "0.000000000000000000000000012e27",
    "0e999999",
    "1e-99999999",
    "1e99999999",
    "-.5",
    "5.",
    "5.e1",
    " +1.20E+1 ",
    "99999999.994999999999999999999",
    "99999999.995",
    "-0.005",
    "0" * 60 + "12",
    "",
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "1d",
    "0x1F",
    "1_000",
    "12,500",
    "１２",
    "\t7",
    "7\n",
    "inf",
    "NaN",
]


def parse_with_decimal(text: str) -> tuple:
    if not re.fullmatch(NUMBER_PATTERN, text):
        return None, None, None, None
    value = Decimal(text)
    truncated = int(value) if -(2**63) - 1 < value < 2**63 else None
    rounded = (
        value.quantize(Decimal("0.01"), ROUND_HALF_UP)
        if value.copy_abs() < Decimal("99999999.995")
        else None
    )
    return truncated, truncated if truncated == value else None, float(text), rounded


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.from_regex(r"\A ?[+-]?[0-9]{0,21}\.?[0-9]{0,21}([eE][+-]?[0-9]{1,2})? ?\Z"),
        min_size=30,
    )
)
@example(EDGE_NUMBERS)
def test_numeric_parsing_matches_decimal_module(spark, texts):
    parsed_df = table(spark, enumerate(texts), "place INT, `a.b` STRING").select(
        "place",
        numbers.truncated("a.b"),
        numbers.whole_number("a.b"),
        numbers.parse_decimal("a.b"),
        numbers.nearest_decimal("a.b", DecimalType(10, 2)),
    )
    assert {texts[row[0]]: row[1:] for row in collect_sorted_rows(parsed_df)} == {
        text: parse_with_decimal(text) for text in texts
    }


def test_infer_type_name(spark):
    expected = {
        " -007 ": "int",
        "9" * 30: "int",
        "1.0": "float",
        "1e5": "float",
        "-INF": "float",
        "nAn": "float",
        "+Infinity": "float",
        "": "str",
        "1_000": "str",
        "10.0.0.1": "str",
        "7\n": "str",
        None: None,
    }
    df = table(spark, [(text,) for text in expected], "text STRING")
    assert (
        dict(df.select("text", numbers.infer_type_name("text")).collect()) == expected
    )


def test_is_missing_and_is_blank_require_exact_matches(spark):
    non_missing = ["None", "na", " ", " NA", "Null", "0"]
    df = table(
        spark,
        [(text,) for text in [None, "", *MISSING_MARKERS, *non_missing]],
        "text STRING",
    )
    assert {
        row.text for row in df.filter(~is_missing(df.schema["text"])).collect()
    } == set(non_missing)
    assert {row.text for row in df.filter(is_blank("text")).collect()} == {None, ""}


FIELDS = st.text(st.sampled_from('a,"\\\n\r 😀'), max_size=5)
GRIDS = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(GRIDS, min_size=20), st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
)
def test_csv_text_parses_csv_module_output(spark, grids, quoting):
    def to_csv(grid):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(grid)
        return buffer.getvalue()

    df = table(spark, enumerate(map(to_csv, grids)), "place INT, content STRING")
    parsed = df.select(
        "place", csv_text.parse_records("content"), csv_text.parse_header("content")
    ).collect()
    assert sorted(parsed) == [
        (index, grid, grid[0] if grid else None) for index, grid in enumerate(grids)
    ]


def test_csv_text_edge_cases(spark):
    large_field = 'x""' * 100_000
    expected = {
        "\n\r\na,b\n\n\r\n1,2": [["a", "b"], ["1", "2"]],
        'a,5" disk,"b"\n "c,d"\n': [["a", '5" disk', "b"], [' "c', 'd"']],
        'a\\,b\n,\n""\n': [["a\\", "b"], ["", ""], [""]],
        'a,"never closed\n1,2': [["a", "never closed\n1,2"]],
        f'"{large_field}",z': [['x"' * 100_000, "z"]],
        None: None,
    }
    df = table(spark, [(text,) for text in expected], "content STRING")
    assert (
        dict(df.select("content", csv_text.parse_records("content")).collect())
        == expected
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    df = table(spark, [(make_timestamp(86399.25),), (before_epoch,)], "t TIMESTAMP")
    utc_columns = [
        func("t")
        for func in (
            times.utc_day,
            times.utc_hour_start,
            times.utc_hour_of_day,
            times.utc_text,
        )
    ]
    assert collect_sorted_rows(
        df.select(*utc_columns, times.seconds_between(lit(make_timestamp()), "t"))
    ) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            23,
            "1969-12-31 23:59:59+00:00",
            -1705708801.0,
        ),
        (
            date(2024, 1, 20),
            make_timestamp(23 * 3600),
            23,
            "2024-01-20 23:59:59.25+00:00",
            86399.25,
        ),
    ]
