"""Jobs without reference SQL, checked against brute-force numpy/pandas versions."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from rosterkit.plans import facility as fac
from rosterkit.plans import jobs
from rosterkit.sources.tables import read_table

FEATURES = ["staffing_rating", "rn_staffing_rating", "qm_rating", "number_of_certified_beds"]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def roster(spark, data_dir) -> pd.DataFrame:
    return fac.roster_core(read_table(spark, data_dir, "provider_info")).toPandas()


def fit(df: pd.DataFrame) -> np.ndarray:
    X = np.column_stack([np.ones(len(df)), df[FEATURES].to_numpy(float)])
    return np.linalg.lstsq(X, df["overall_rating"].to_numpy(float), rcond=None)[0]


def test_rating_regression(spark, data_dir, roster):
    complete = roster.dropna(subset=["overall_rating", *FEATURES])
    got = {r["term"]: r["coefficient"] for r in jobs.rating_regression(spark, data_dir).collect()}
    ref = fit(complete)
    assert got["rows"] == len(complete)
    assert [got[t] for t in ["intercept", *FEATURES]] == pytest.approx(list(ref), rel=1e-6, abs=1e-9)


def test_rating_model_state_cv(spark, data_dir, roster):
    complete = roster.dropna(subset=["overall_rating", *FEATURES]).copy()
    complete["group"] = complete["state"].fillna("Unknown")
    groups = sorted(complete["group"].unique(), key=lambda s: s.encode())
    complete["fold"] = complete["group"].map({g: i % 5 for i, g in enumerate(groups)})
    got = {r["fold"]: (r["train_rows"], r["test_rows"], r["rmse"]) for r in
           jobs.rating_model_state_cv(spark, data_dir).collect()}
    for fold, test in complete.groupby("fold"):
        train = complete[complete["fold"] != fold]
        beta = fit(train)
        X = np.column_stack([np.ones(len(test)), test[FEATURES].to_numpy(float)])
        rmse = math.sqrt(np.mean((test["overall_rating"].to_numpy(float) - X @ beta) ** 2))
        assert got[fold][:2] == (len(train), len(test))
        assert got[fold][2] == pytest.approx(rmse, rel=1e-6)


def within_rank(values: np.ndarray, answer: float, target_rank: int, n: int) -> bool:
    """Some 1-based rank of ``answer`` among sorted values is within ceil(0.01 n) of the target."""
    s = np.sort(values)
    ranks = np.nonzero(s == answer)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target_rank)) <= math.ceil(0.01 * n)


def test_approx_state_bed_medians(spark, data_dir, roster):
    rows = roster.dropna(subset=["state", "number_of_certified_beds"])
    got = {r["state"]: (r["n"], r["approx_median"]) for r in jobs.approx_state_bed_medians(spark, data_dir).collect()}
    assert set(got) == set(rows["state"])
    for state, g in rows.groupby("state"):
        n, med = got[state]
        assert n == len(g) and within_rank(g["number_of_certified_beds"].to_numpy(), med, math.ceil(n / 2), n)


def test_approx_measure_deciles(spark, data_dir):
    long = jobs.quality_measures_long(spark, data_dir).toPandas().dropna(subset=["value"])
    got = {r["measure_id"]: (r["n"], r["deciles"]) for r in jobs.approx_measure_deciles(spark, data_dir).collect()}
    assert set(got) == set(long["measure_id"])
    for m, g in long.groupby("measure_id"):
        n, deciles = got[m]
        assert n == len(g) and deciles == sorted(deciles) and len(deciles) == 9
        for i, d in enumerate(deciles, start=1):
            assert within_rank(g["value"].to_numpy(), d, math.ceil(i * n / 10), n)


def test_approx_cited_facilities(spark, data_dir, roster):
    cit = fac.citation_events(read_table(spark, data_dir, "health_citations")).toPandas()
    cit = cit.dropna(subset=["ccn", "survey_date"])
    states = roster.set_index("ccn")["state"]
    cit["state"] = cit["ccn"].map(states).fillna("none")
    cit["year"] = pd.to_datetime(cit["survey_date"]).dt.year
    exact = cit.groupby(["state", "year"]).agg(citations=("ccn", "size"), facilities=("ccn", "nunique"))
    got = {(r["state"], r["year"]): (r["citations"], r["facilities_estimate"]) for r in
           jobs.approx_cited_facilities(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for key, row in exact.iterrows():
        assert got[key][0] == row["citations"]
        assert abs(got[key][1] - row["facilities"]) <= 0.05 * row["facilities"]


def test_roster_correlations_match_pandas(spark, data_dir, roster):
    cols = list(fac.ROSTER_NUMERICS)
    ref = roster[cols].astype(float).corr(min_periods=2)
    got = jobs.roster_correlations(spark, data_dir).collect()
    assert len(got) == 36
    for r in got:
        want = ref.loc[r["col_a"], r["col_b"]]
        if r["corr"] is None:
            assert np.isnan(want)
        else:
            assert r["corr"] == pytest.approx(want, abs=1e-9)
    ranked = sorted(jobs.rating_correlations(spark, data_dir).collect(), key=lambda r: r["rank"])
    assert ranked[0]["feature"] == "overall_rating" and ranked[0]["corr"] == 1.0


def test_roster_iqr_filter_matches_numpy(spark, data_dir, roster):
    df = roster[["ccn", "number_of_certified_beds", "average_number_of_residents_per_day"]].copy()
    for c in ["number_of_certified_beds", "average_number_of_residents_per_day"]:
        q1, q3 = df[c].quantile([0.25, 0.75])
        df = df[(df[c] >= q1 - 1.5 * (q3 - q1)) & (df[c] <= q3 + 1.5 * (q3 - q1))]
    got = sorted(r["ccn"] for r in jobs.roster_iqr_filter(spark, data_dir).collect())
    assert got == sorted(df["ccn"])


def test_model_matrix_laws(spark, data_dir):
    mm = jobs.model_matrix(spark, data_dir).toPandas()
    assert mm["ccn"].is_unique
    indicators = [c for c in mm.columns if c.startswith(("state_", "ownership_type_"))]
    assert indicators and set(np.unique(mm[indicators].to_numpy())) <= {0, 1}
    for c in ["number_of_certified_beds", "total_fines_usd_36mo", "qm_domain_z_us"]:
        v = mm[c].to_numpy(float)
        assert abs(v.mean()) < 1e-9 and (abs(v.std() - 1) < 1e-9 or np.allclose(v, 0))
    assert not mm.select_dtypes("number").isna().any().any()
