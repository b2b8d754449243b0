"""Generic operators against brute-force versions computed here, on small built rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterkit.operators.features import (
    bucket_and_encode, bucket_rare, group_folds, impute_group_median, impute_mode, iqr_filter,
    missing_flags, one_hot, standard_scale,
)
from rosterkit.operators.records import first_per_key, latest_per_key
from rosterkit.operators.roles import table_roles
from rosterkit.operators.stats import group_stats, ols_fit, pair_correlations, target_correlations


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("b", 2, None), ("a", 2, "z")], "k string, n int, v string")
    got = {r["k"]: (r["n"], r["v"]) for r in first_per_key(df, ["k"], ["n"]).collect()}
    assert got == {"a": (1, "y"), "b": (2, None)}
    assert first_per_key(df, ["k"], ["n"]).columns == df.columns


def test_latest_dated_beats_undated_and_ties_go_to_larger(spark):
    rows = [("f", "m", None, False, 9, 1.0), ("f", "m", "2024-01-01", False, 1, 2.0),
            ("f", "m", "2024-01-01", True, 0, None), ("g", "m", None, False, 3, 5.0), ("g", "m", None, True, 1, 6.0)]
    df = (spark.createDataFrame(rows, "ccn string, measure_id string, d string, mds boolean, line_no int, value double")
          .withColumn("period_end", F.to_date("d")).drop("d"))
    got = {r["ccn"]: (r["value"], r["line_no"]) for r in
           latest_per_key(df, ["ccn", "measure_id"], "period_end", ["mds", "line_no"]).collect()}
    assert got == {"f": (None, 0), "g": (6.0, 1)}


def test_group_median_fills_from_state_then_overall(spark):
    rows = [("A", 1.0), ("A", None), ("A", None), ("A", None), ("B", 10.0), ("B", 20.0), ("C", None), (None, None),
            (None, 3.0)]
    df = spark.createDataFrame([(i, s, v) for i, (s, v) in enumerate(rows)], "id int, state string, x double")
    out = {r["id"]: (r["x"], r["x_was_missing"]) for r in
           impute_group_median(missing_flags(df, ["x"]), ["x"], "state").collect()}
    filled = [1.0, 1.0, 1.0, 1.0, 10.0, 20.0, 3.0]  # group-filled values; overall median of these
    overall = float(np.median(filled))
    assert out[1] == (1.0, 1) and out[4] == (10.0, 0)
    assert out[6] == (overall, 1) and out[7] == (overall, 1) and out[8] == (3.0, 0)


def test_iqr_filter_bounds_inclusive_and_null_dropped(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert sorted(r[0] for r in iqr_filter(df, ["x"]).collect()) == [1.0, 2.0, 3.0]


def test_iqr_filter_is_sequential(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=200), rng.normal(size=200)
    a[:5] = 50
    b[5:10] = -40
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    keep = np.ones(200, bool)
    for col in (a, b):
        q1, q3 = np.percentile(col[keep], [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        keep &= (col >= lo) & (col <= hi)
    assert iqr_filter(df, ["a", "b"]).count() == int(keep.sum())


def test_standard_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (3.0, 5.0, None)], "a double, c double, n double")
    got = sorted((r["a"], r["c"], r["n"]) for r in standard_scale(df, ["a", "c", "n"]).collect())
    assert got == [(-1.0, 0.0, 0.0), (1.0, 0.0, None)]


def test_bucket_rare_thresholds(spark):
    rows = [("x",)] * 49 + [("y",)] * 50 + [(None,)]
    df = spark.createDataFrame(rows, "c string")
    got = {(r["c"]) for r in bucket_rare(df, ["c"], 50).collect()}
    assert got == {"Other", "y", None}
    enc = bucket_and_encode(df, ["c"], 50)
    freq = {r["c"]: r["c_freq"] for r in enc.collect()}
    assert freq == {"Other": 49, "y": 50, "Unknown": 1}


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("c",)], "c string")
    assert sorted(r[0] for r in impute_mode(df, ["c"]).collect()) == ["a", "a", "a", "b", "b", "c"]
    empty = spark.createDataFrame([(None,), (None,)], "c string")
    assert [r[0] for r in impute_mode(empty, ["c"]).collect()] == [None, None]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "c")], "id int, c string")
    out = one_hot(df, ["c"])
    assert out.columns == ["id", "c_b", "c_c"]
    assert {r["id"]: (r["c_b"], r["c_c"]) for r in out.collect()} == {1: (1, 0), 2: (0, 0), 3: (0, 0), 4: (0, 1)}


def test_one_hot_and_scaling_take_any_level(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "B"), (4, "Care `x` Inc.")], "id int, c string")
    out = one_hot(df, ["c"])
    assert out.columns == ["id", "c_Care `x` Inc.", "c_a", "c_b"]
    scaled = standard_scale(out, out.columns[1:])
    assert abs(sum(r[1] for r in scaled.collect())) < 1e-9


def test_constant_columns_do_not_vary(spark):
    rows = [(i, 12.34, float(i % 7)) for i in range(59)]
    df = spark.createDataFrame(rows, "id int, same double, x double").repartition(5)
    assert {r.same for r in standard_scale(df, ["same"]).collect()} == {0.0}
    assert [r.std for r in group_stats(df.withColumn("g", F.lit(1)), ["g"], "same").collect()] == [0.0]
    pairs = {(r.col_a, r.col_b): r.corr for r in pair_correlations(df, ["same", "x"]).collect()}
    assert pairs["same", "same"] is None and pairs["same", "x"] is None and pairs["x", "x"] == 1.0


def test_group_folds_keep_groups_together(spark):
    states = ["CA", "TX", None, "AL", "CA", "NY", "OH", "WA", "TX"]
    df = spark.createDataFrame(list(enumerate(states)), "id int, state string")
    out = group_folds(df, "state", 5).collect()
    fold_of = {}
    for r in out:
        assert fold_of.setdefault(r["state"], r["fold"]) == r["fold"]
    ordered = sorted(fold_of)
    assert {s: i % 5 for i, s in enumerate(ordered)} == fold_of


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=60)
    y = 2 * x + rng.normal(size=60)
    z = np.full(60, 3.0)
    rows = [(float(a), None if i % 7 == 0 else float(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, z))]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in pair_correlations(df, ["x", "y", "z"]).collect()}
    mask = np.array([i % 7 != 0 for i in range(60)])
    assert got[("x", "y")] == pytest.approx(np.corrcoef(x[mask], y[mask])[0, 1])
    assert got[("y", "x")] == got[("x", "y")] and got[("x", "x")] == 1.0
    assert got[("x", "z")] is None and got[("z", "z")] is None
    ranked = {r["feature"]: r["rank"] for r in target_correlations(df, ["x", "y", "z"], "x").collect()}
    assert ranked == {"x": 1, "y": 2, "z": 3}


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 3))
    y = 1.5 + X @ np.array([0.5, -2.0, 3.0]) + rng.normal(scale=0.1, size=80)
    rows = [tuple(float(v) for v in (*X[i], y[i])) for i in range(80)] + [(None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    coef, n = ols_fit(df, "y", ["a", "b", "c"])
    ref = np.linalg.lstsq(np.column_stack([np.ones(80), X]), y, rcond=None)[0]
    assert n == 80 and np.allclose(coef, ref)


def test_roles_take_one_column_each():
    cols = ["ccn", "penalty_date", "penalty_type", "fine_amount", "payment_denial", "processing_date"]
    r = table_roles("penalties", cols)
    assert r == {"key": "ccn", "date": "penalty_date", "amount": "fine_amount", "flag": "payment_denial"}
    r = table_roles("qm_claims", ["ccn", "measure_id", "score", "period_start_date", "period_end_date"])
    assert (r["period_start"], r["period_end"], r["value"]) == ("period_start_date", "period_end_date", "score")


def test_measure_trend_against_brute_force(spark):
    """Latest and previous period per (ccn, measure), checked against a plain Python pass."""
    from rosterkit.plans.facility import measure_trend

    d = dt.date
    # (source, line_no, ccn, measure_id, value, period_end)
    rows = [
        ("claims", 1, "000001", "m1", 10.0, d(2024, 3, 31)),
        ("mds", 2, "000001", "m1", 12.0, d(2024, 3, 31)),     # same period: assessment row wins
        ("claims", 3, "000001", "m1", 8.0, d(2024, 6, 30)),
        ("claims", 4, "000001", "m1", 5.0, d(2023, 12, 31)),
        ("claims", 5, "000001", "m2", 3.0, d(2024, 6, 30)),   # one period only
        ("claims", 6, "000001", "m3", None, d(2024, 6, 30)),  # latest value missing
        ("claims", 7, "000001", "m3", 4.0, d(2024, 3, 31)),
        ("claims", 8, "000002", "m1", 1.0, None),             # undated rows are left out
        ("claims", 9, "000002", "m1", 2.0, d(2024, 6, 30)),
        ("claims", 10, "000002", "m1", 7.0, d(2024, 6, 30)),  # same source: larger line wins
        ("claims", 11, "000002", "m1", 6.0, d(2024, 3, 31)),
        ("claims", 12, None, "m1", 9.0, d(2024, 6, 30)),      # no key
        ("mds", 13, "000003", None, 9.0, d(2024, 6, 30)),     # no measure
        ("claims", 14, "000003", "m2", 2.5, d(2024, 3, 31)),
        ("mds", 15, "000003", "m2", 2.0, d(2024, 3, 31)),
        ("mds", 16, "000003", "m2", 1.0, d(2024, 6, 30)),
    ]
    long = spark.createDataFrame(rows, "source string, line_no long, ccn string, measure_id string, "
                                       "value double, period_end date")
    signs = spark.createDataFrame([("m1", -1), ("m2", 1), ("m3", 1)], "measure_id string, sign int")
    got = {(r["ccn"], r["measure_id"]): tuple(r)[2:] for r in measure_trend(long, signs).collect()}

    sign = {"m1": -1, "m2": 1, "m3": 1}
    best = {}
    for src, line, ccn, m, v, pe in rows:
        if ccn is None or m is None or pe is None:
            continue
        key, rank = (ccn, m, pe), (src == "mds", line)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, v)
    want = {}
    for ccn, m in {(k[0], k[1]) for k in best}:
        periods = sorted((k[2] for k in best if k[:2] == (ccn, m)), reverse=True)[:2]
        lv = best[(ccn, m, periods[0])][1]
        pe, pv = (periods[1], best[(ccn, m, periods[1])][1]) if len(periods) == 2 else (None, None)
        change = lv - pv if lv is not None and pv is not None else None
        want[(ccn, m)] = (periods[0], lv, pe, pv, change, None if change is None else sign[m] * change)
    assert got == want
    assert got[("000001", "m1")] == (d(2024, 6, 30), 8.0, d(2024, 3, 31), 12.0, -4.0, 4.0)
