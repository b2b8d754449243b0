"""Rule counting, column profiles, date promotion and the CSV reader, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from rosterkit.sources.tables import read_csv_strings, read_tables


def test_csv_reader_keeps_quotes_and_newlines(spark, scratch):
    path = os.path.join(scratch, "roster.csv")
    # Made-up rows for the test: a doubled quote, a quoted newline and reader null markers.
    with open(path, "w", encoding="utf-8") as f:
        f.write('CCN,Name,Beds\n015009,"Oak ""North"" Home",NA\n015010,"Two\nLines",#N/A\n015011,,-nan\n')
    rows = read_csv_strings(spark, path).collect()
    assert [tuple(r) for r in rows] == [("015009", 'Oak "North" Home', None), ("015010", "Two\nLines", None),
                                        ("015011", None, None)]


def test_optional_tables_are_skipped(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001", "penalties.parquet")
    spark.read.parquet(src).write.parquet(os.path.join(scratch, "penalties.parquet"))
    tables = read_tables(spark, scratch)
    assert list(tables) == ["penalties"]
    assert tables["penalties"].where(F.col("penalty_type").isNull()).count() == 0


def test_null_marker_counts_match_pandas(spark, odd_dir):
    """Rows, nulls and reader markers per text column, against a pandas count of the same files."""
    import pandas as pd

    from rosterkit.functions.text import CSV_NA_MARKERS
    from rosterkit.plans import jobs

    got = {(r["table_name"], r["column_name"]): (r["rows"], r["nulls"], r["markers"])
           for r in jobs.null_marker_counts(spark, odd_dir).collect()}
    want = {}
    for t in jobs.RAW_FACTS:
        pdf = pd.read_parquet(os.path.join(odd_dir, f"{t}.parquet"))
        for c in pdf.columns:
            if pdf[c].dtype == object:
                v = pdf[c]
                want[(t, c)] = (len(v), int(v.isna().sum()), int(v.isin(CSV_NA_MARKERS).sum()))
    assert got == want
