"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("provider_info", "penalties", "survey_dates", "survey_summary", "health_citations",
          "vbp_performance", "qm_claims", "qm_mds", "state_averages", "measure_direction")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def rows_of(records, cols, places):
    return sorted((tuple(norm(r[c], places) for c in cols) for r in records), key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6):
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols, places)
    rel = con.sql(sql)
    names = rel.columns
    want_raw = [dict(zip(names, r)) for r in rel.fetchall()]
    assert set(cols) == set(names), (cols, names)
    want = rows_of(want_raw, cols, places)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
