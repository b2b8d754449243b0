"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterkit.functions import (
    clean_text, derive_key, parse_date, parse_flag, parse_number, raw_identifier, reader_nulls,
    recode, severity_letter, severity_weight, title_case, valid_state,
)
from rosterkit.functions.dates import DATE_FORMATS, layout_shape
from rosterkit.plans.features import OWNERSHIP_RECODE


def one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_derive_key(spark):
    got = one(spark, ["15009.0", "12345678", "14E247", "abc", None, "CCN 015009", " 15009\t", "7"], derive_key)
    assert got == ["015009", "345678", "000014", None, None, "015009", "015009", "000007"]


def test_raw_identifier(spark):
    got = one(spark, ["015009", "15009", "15009.0", " 015009 ", "CCN 015009", "10015009"], raw_identifier)
    assert got == ["15009"] * 5 + ["10015009"]


def test_parse_number(spark):
    vals = ["$1,234.50", "12%", "1e3", "(5)", "12d", "nan", "inf", "-3.5", ".5", "5.", " 7 ", "0x1p3", None, "N/A"]
    assert one(spark, vals, parse_number) == [1234.5, 12.0, 1000.0, None, None, None, None, -3.5, 0.5, 5.0,
                                              7.0, None, None, None]


def test_parse_date(spark):
    vals = ["1/5/2024", "20240105", "2024-01-05", "2024-01-05 00:00:00", "2024-02-30", "2023-13-01", "TBD",
            "31/12/2024", None]
    d = dt.date(2024, 1, 5)
    assert one(spark, vals, parse_date) == [d, d, d, d, None, None, None, None, None]


def test_parse_date_shape_guard_changes_nothing(spark):
    """Skipping layouts whose shape a value lacks gives what trying every layout gives."""
    vals = ["2024-01-05", "2024-1-5", " 2024-01-05", "+2024-01-05", "+12024-01-05", "12024-01-05",
            "2024-02-29", "2023-02-29", "01/05/2024", "13/1/2024", "1/5/24", "1/5/+2024", "2024010",
            "202401055", "+20240105", "2024-01-05 1:2:3", "2024-01-05T10:11:12", "", "2024/01/05",
            "2024-01-05 24:00:00", "0000-01-01", "-2024-01-05", "10000-01-01", "1/5/2024 ", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    every = F.to_date(F.coalesce(*[F.try_to_timestamp(F.col("v"), F.lit(f)) for f in DATE_FORMATS]))
    assert df.where(~every.eqNullSafe(parse_date("v"))).count() == 0
    assert layout_shape("dd MMM yyyy") is None
    assert layout_shape("yyyyMMdd") == "^[+-]?[0-9]+$"


def test_parse_flag(spark):
    assert one(spark, ["yes", "1", "N", "1.0", " Y", None, "TRUE", "Y"], parse_flag) == [1, 1, 0, 0, 0, 0, 1, 1]


def test_severity(spark):
    vals = ["c", "F", "G", "L", "M", None, "Level E", "scope g", "NA", "n/a", " d", "None"]
    assert one(spark, vals, severity_weight) == [1, 2, 4, 8, 0, 0, 8, 1, 0, 0, 2, 0]
    assert one(spark, ["Level E", "x", "NA"], severity_letter) == ["L", None, None]


def test_clean_text(spark):
    # Invisible and compatibility characters made up for the test.
    vals = ["\ufb01ne", "caf\u00e9", "a\u200bb", " n/a ", "Unknown", "  two   words\t", "\u201cq\u201d \u2018s\u2019",
            "\ufeffx", "--", "a\u00a0b", None]
    got = one(spark, vals, clean_text)
    assert got == ["fine", "cafe\u0301", "ab", None, "Unknown", "two words", "\"q\" 's'", "x", None, "a b", None]


def test_reader_nulls_then_clean(spark):
    got = one(spark, ["NA", "None", " NA ", "NULL", "x"], lambda c: clean_text(reader_nulls(c)))
    assert got == [None, None, "NA", None, "x"]


def test_title_case_and_recode(spark):
    vals = ["for profit", "o'neil llc", "GOVERNMENT - STATE", "for-profit", "3rd street", None]
    assert one(spark, vals, title_case) == ["For Profit", "O'Neil Llc", "Government - State", "For-Profit",
                                            "3Rd Street", None]
    got = one(spark, vals, lambda c: recode(title_case(c), OWNERSHIP_RECODE))
    assert got == ["For-Profit", "O'Neil Llc", "Government", "For-Profit", "3Rd Street", None]


def test_valid_state(spark):
    assert one(spark, [" pr ", "Texas", "ZZ", "ca", None, "N/A"], valid_state) == ["PR", None, None, "CA", None, None]
