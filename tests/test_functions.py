"""Test column expressions on small handwritten cases and against their Python equivalents."""

import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattloom.functions import dates, display, markup, text
from wattloom.functions.accuracy import array_metrics, metrics

FEW_EXAMPLES = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@FEW_EXAMPLES
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "a~!é\N{ZERO WIDTH SPACE}\x1f", max_size=6),
        min_size=50,
    )
)
def test_strip_removes_only_unicode_whitespace(spark, names):
    assert apply_column_function(spark, text.strip, names) == [
        name.strip(text.WHITE_SPACE) for name in names
    ]


def test_decimal_parsing_accepts_only_finite_decimals(spark):
    cases = {"1,234.5": 1234.5, "-.5E+1": -5.0, "+7.": 7.0}
    cases |= dict.fromkeys(
        [
            "",
            "n/a",
            "12d",
            "1f",
            "0x10",
            "NaN",
            "Infinity",
            "1e999",
            "1\n",
            ".",
            "1e",
            None,
        ]
    )
    assert apply_column_function(spark, text.parse_grouped_decimal, cases) == list(
        cases.values()
    )
    assert apply_column_function(spark, text.parse_decimal, ["1,234"]) == [None]


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    cases = {"29-02-2024": date(2024, 2, 29)}
    cases |= dict.fromkeys(["29-02-2023", "1-1-2024", "2024-01-01", "01-01-0000", ""])
    assert apply_column_function(spark, dates.parse_day_first, cases) == list(
        cases.values()
    )
    assert apply_column_function(
        spark, dates.format_day_first, [date(2024, 2, 9)], "date"
    ) == ["09-02-2024"]


def test_local_date_uses_grid_time_zone(spark):
    instant = datetime(2026, 9, 28, 3, 17, tzinfo=timezone.utc)
    time_zones = [
        "UTC",
        "America/Denver",
        "America/Halifax",
        "Etc/GMT+4",
        "Pacific/Auckland",
    ]
    local_dates = apply_column_function(
        spark, lambda time_zone: dates.to_local_date(instant, time_zone), time_zones
    )
    assert [local_date.day for local_date in local_dates] == [28, 27, 28, 27, 28]


@FEW_EXAMPLES
@given(
    st.lists(
        st.integers(-(10**10), 10**10).map(lambda number: number / 200), min_size=50
    )
)
@example([0.125, 0.375, 2.675, 1.005, 0.005, -0.005, -0.001, 0.0, 999.995, 1234.5])
def test_format_mw_matches_python_formatting(spark, numbers):
    assert apply_column_function(
        spark, display.format_mw, [*numbers, None], "double"
    ) == [*map("{:,.2f} MW".format, numbers), "N/A"]


def test_unclosed_rows_and_cells_end_at_next_sibling(spark):
    page = "<table><tr><td>a<td>1 < 2<tr><th>&lt;b&gt;</table><table><track><tr><td>cut"
    rows = apply_column_function(spark, markup.extract_table_rows, [page])[0]
    assert apply_column_function(spark, markup.extract_cell_texts, [*rows, ""]) == [
        ["a", "1 < 2"],
        ["<b>"],
        [],
    ]


def test_outer_row_preserves_cells_after_nested_table(spark):
    nested_table = "<TABLE class='x'><tr><td><table><tr><td>600</td></tr></table></td><td>MW</td></tr></TABLE>"
    outer_table = f"<table><tr><td>North</td><td>{nested_table}</td><td>7</td></tr><tr><td>South<td>500<td>8</table>"
    page = f"</table><table><tr><td>Banner</td></tr></table>{outer_table}<table><tr><td>cut<table><tr><td>off"
    assert apply_column_function(
        spark,
        markup.extract_cell_texts,
        apply_column_function(spark, markup.extract_page_rows, [page])[0],
    ) == [
        ["Banner"],
        ["North", "600 MW", "7"],
        ["South", "500", "8"],
        ["600", "MW"],
        ["600"],
    ]
    tables, null_result = apply_column_function(spark, markup.tables, [page, None])
    assert (
        list(map(len, apply_column_function(spark, markup.extract_table_rows, tables)))
        == [1, 2, 1, 1, 0, 0]
        and null_result is None
    )


def test_parses_very_long_markup_without_truncation(spark):
    page = "<tr><td " + 'a="b" ' * 50_000 + ">" + "<i></i>" * 50_000 + "end</td></tr>"
    assert apply_column_function(
        spark,
        lambda value: markup.extract_cell_texts(markup.extract_table_rows(value)[0]),
        [page],
    ) == [["end"]]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(110.0, 100.0), (180.0, 200.0), (400.0, 400.0)],
            (10, math.sqrt(500 / 3), 20 / 3),
        ),
        ([(5.0, 0.0), (110.0, 100.0)], (7.5, math.sqrt(62.5), 10)),
        ([(5.0, 0.0)], (5, 5, None)),
        ([], (None, None, None)),
    ],
)
def test_zero_actuals_are_excluded_only_from_mape(spark, pairs, expected):
    pairs_df = spark.createDataFrame(
        [(pairs,)], "pairs array<struct<guess double, actual double>>"
    )
    assert tuple(
        pairs_df.selectExpr("inline(pairs)").agg(*metrics("guess", "actual")).first()
    ) == pytest.approx(expected)
    assert tuple(
        pairs_df.select(*array_metrics("pairs", "guess", "actual").values()).first()
    ) == pytest.approx(expected)
