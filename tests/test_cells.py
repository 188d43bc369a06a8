"""Tests for parsing individual cell values."""

import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lotwise.functions import cells
from lotwise.operators.cleaning import parse_cells, uppercase_text
from tests.support.compare import collect_rows


def read(spark, column: str, texts, transform=parse_cells) -> dict:
    raw_df = spark.createDataFrame(
        pa.table({name: pa.array(texts, pa.string()) for name in ("typed", column)})
    )
    return dict(collect_rows(transform(raw_df)))


@pytest.mark.parametrize(
    "column, expected",
    [
        (
            "compression_units",
            {
                "980": 980,
                "\xa0 12.5\t": 12.5,
                "+.5": 0.5,
                "-7.": -7,
                "9.5E+04": 95_000,
                "1e-999999999": 0,
            }
            | {" 999999999999999999 ": 1e18}
            | dict.fromkeys(
                [None, "", "1,200", "NaN", "Infinity", "1d", "0x10", "97%", "\x011"]
            )
            | dict.fromkeys(["1e18", "1e999999999"]),
        ),
        (
            "batch_size",
            {
                "5000": 5000,
                "5000.0": 5000,
                "5e3": 5000,
                "-0": 0,
                "0e999": 0,
                "-999999999999999999": 1 - 10**18,
            }
            | dict.fromkeys(
                [
                    "5000.5",
                    "5000.0000000000000001",
                    "1e-999999999",
                    "1000000000000000000",
                    "tbd",
                ]
            ),
        ),
        (
            "coating_yield",
            {
                "96,21%": 0.9621,
                " 0.97 ": 0.97,
                "95": 0.95,
                "10": 10,
                "10.5": 0.105,
                "5%": 5,
                "96.215 %": 0.96215,
            }
            | {"-96%": -96, " ": None, "1,234.5": None},
        ),
        ("compression_yield", {"97": 97, "0,97": None}),
        (
            "coating_date",
            dict.fromkeys(
                ["2026-01-05", "2026-01-05 23:59:59", "1/5/2026", " 01/05/2026\n"],
                date(2026, 1, 5),
            )
            | {"2/29/2024": date(2024, 2, 29), "1999-12-31": date(1999, 12, 31)}
            | dict.fromkeys(
                [
                    "2026-02-30",
                    "2/29/2026",
                    "2026-1-5",
                    "2026",
                    "2026-01-05 8:00",
                    "1/5/26",
                    "n/a",
                    None,
                ]
            ),
        ),
    ],
)
def test_parses_cells_as_documented(spark, column, expected):
    assert read(spark, column, list(expected)) == expected


def reference_parse_number(text: str) -> Decimal | None:
    stripped = text.strip()
    if (
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped)
        and Decimal(stripped).copy_abs() < 10**18
    ):
        return Decimal(stripped)
    return None


def reference_parse_date(text: str) -> date | None:
    formats_by_pattern = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    for pattern, date_format in formats_by_pattern.items():
        if re.fullmatch(pattern, text.strip()):
            try:
                return datetime.strptime(text.strip(), date_format).date()
            except ValueError:
                break
    return None


@settings(max_examples=8, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_parsing_matches_python_reference_on_random_input(spark, random):
    texts = [
        "".join(random.choices("0011599..+-eE \xa0,d", k=random.randrange(8)))
        for _ in range(3000)
    ]
    numbers = {text: reference_parse_number(text) for text in texts}
    assert read(spark, "coating_units", texts) == {
        text: n if n is None else float(n) for text, n in numbers.items()
    }
    integers = {
        text: n if n is not None and n == n.to_integral_value() else None
        for text, n in numbers.items()
    }
    assert read(spark, "batch_size", texts) == integers
    date_parts = [
        "2024",
        "2026",
        "0000",
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        " 2026",
        "30 ",
        "",
    ]
    texts = [
        random.choice("-/").join(random.choices(date_parts, k=3)) for _ in range(3000)
    ]
    assert read(spark, "coating_date", texts) == {
        text: reference_parse_date(text) for text in texts
    }


def test_percentages_round_half_up(spark):
    percent_expr = "format_string('%d,%02d5%%', id DIV 100, id % 100) AS coating_yield"
    ties_df = spark.range(1001, 15_000).selectExpr("id", percent_expr)
    assert (
        parse_cells(ties_df)
        .filter("CAST(coating_yield AS DECIMAL(23, 4)) * 10000 <> id + 1")
        .isEmpty()
    )


def test_uppercase_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        actual = read(
            spark,
            "cell",
            ["mixer é ", "maß", None],
            lambda df: uppercase_text(df, ["cell"]),
        )
    finally:
        locale_class.setDefault(original_locale)
    assert actual == {"mixer é ": "MIXER É ", "maß": "MASS", None: None}


def test_placeholders_are_not_machine_names(spark):
    def flag_machine_names(df):
        return df.withColumn("cell", cells.is_machine_name(col("cell")))

    expected = {
        "PRESS A": True,
        "": True,
        "C/o toll": False,
        "see LOGbook": False,
        None: None,
    }
    assert read(spark, "cell", list(expected), flag_machine_names) == expected


def test_missing_columns_are_skipped(spark):
    raw_df = spark.sql(
        "SELECT 'done' AS coating_status, '1/5/2026' AS coating_date, 'x' AS other"
    )
    assert collect_rows(parse_cells(uppercase_text(raw_df))) == [
        ("DONE", date(2026, 1, 5), "x")
    ]
