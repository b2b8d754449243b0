"""Extracts as CSV files, events read as zero, and drift between months; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rosterkit.plans.drift import feature_drift
from rosterkit.plans.features import join_or_zero, unfilled_features
from rosterkit.sources.tables import read_csv_extract, read_csv_tables


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)
    return os.path.join(folder, name)


def test_csv_extract_keeps_hard_values_and_file_order(spark, scratch):
    os.makedirs(os.path.join(scratch, "penalties.csv"))
    head = "CMS Certification Number (CCN),Levied,Fine Amount,Penalty Type\n"
    write(scratch, "penalties.csv/b.csv", head + '3,7,0,"last"\n')
    write(scratch, "penalties.csv/a.csv", head + '1,5,0,"a ""b"", c\nd"\n2,N/A,0, x \n')
    tables = read_csv_tables(spark, scratch, {"penalties": {"fine_amount": "Levied"}})
    assert list(tables) == ["penalties"]
    rows = tables["penalties"].repartition(3).orderBy("line_no").collect()
    assert [(r.cms_certification_number_ccn, r.fine_amount, r.penalty_type) for r in rows] == [
        ("1", "5", 'a "b", c\nd'), ("2", None, " x "), ("3", "7", "last")]


def test_large_csv_files_are_read_in_parallel(spark, scratch):
    with open(f"{scratch}/penalties.csv", "w") as out:
        out.write("Fine Amount\n" + "".join(f"{i}\n" for i in range(20_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_csv_tables(spark, scratch, multiline=False)["penalties"]
        assert rows.rdd.getNumPartitions() > 3
        assert [r.fine_amount for r in rows.orderBy("line_no").collect()] == [str(i) for i in range(20_000)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_headers_that_clash_or_lack_are_errors(spark, scratch):
    path = write(scratch, "x.csv", "Fine Amount,fine-amount\n1,2\n")
    with pytest.raises(ValueError, match="normalize"):
        read_csv_extract(spark, path)
    with pytest.raises(ValueError, match="no columns headed"):
        read_csv_extract(spark, path, {"fine_amount": "Levied"})


def test_absent_events_are_zero_but_unknown_rates_stay_null(spark):
    roster = spark.createDataFrame([("1",), ("2",), ("3",)], "ccn string")
    rates = spark.createDataFrame([("1", 4.0), ("2", None)], "ccn string, rate double")
    assert {r.ccn: r.rate for r in join_or_zero(roster, rates).collect()} == {"1": 4.0, "2": None, "3": 0.0}


def months(spark, beds):
    rows = [(i, f"{i:06}", "TX", "NONE" if i == 1 else "Ann", str(b) if b else None) for i, b in enumerate(beds, 1)]
    roster = spark.createDataFrame(rows, "line_no long, ccn string, state string, county string, number_of_certified_beds string")
    return lambda **choices: unfilled_features({"provider_info": roster}, dt.date(2025, 9, 30), **choices)


def test_drift(spark):
    old, new = months(spark, [10, 20, 30, None])(), months(spark, [10, 40, 60, 80])()
    found = {r.feature: tuple(r)[1:] for r in feature_drift(old, new).collect()}
    assert found == {"number_of_certified_beds": (20.0, 50.0, 30.0, 0.25, 0.0, -0.25),
                     "state": (None, None, None, 0.0, 0.0, 0.0), "county": (None, None, None, 0.0, 0.0, 0.0)}
    assert {r.median_change for r in feature_drift(old, old).collect()} == {0.0, None}


def test_null_words_in_any_case(spark):
    month = months(spark, [1, 2])
    assert {r.county for r in month().collect()} == {"NONE", "Ann"}
    assert {r.county for r in month(ignore_case=True).collect()} == {None, "Ann"}
