"""What a new extract changed in history, and the facilities most like each other."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from rosterkit.operators.neighbours import nearest_rows
from rosterkit.plans import facility as fac
from rosterkit.plans import history, jobs
from rosterkit.sources.tables import read_table

TYPED = "ccn string, event_date date, item string, amount double, received_at timestamp"
UTC = dt.timezone.utc


def row(ccn, day, item, amount, received):
    return ccn, day, item, amount, dt.datetime(*received, tzinfo=UTC)


def test_restated_rows(spark):
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    before = [row("1", may, "Fine", 10.0, (2025, 5, 2)), row("1", may, "Fine", 10.0, (2025, 5, 2)),   # one copy goes
              row(None, None, None, None, (2025, 5, 3)),                                                  # stays, all null
              row("2", may, "Fine", 5.0, (2025, 5, 3)),                                                    # revised
              row("3", may, "Fine", 5.0, (2025, 5, 3)),                                                    # moved to June
              row("4", may, "Fine", 5.0, (2024, 12, 31, 23, 59)),                                          # left the window
              row("5", may, "Fine", 5.0, (2025, 5, 3))]                                                    # differs by rounding
    now = [before[0], before[2], row("2", may, "Fine", 7.5, (2025, 5, 3)), row("3", june, "Fine", 5.0, (2025, 5, 3)),
           row("5", may, "Fine", 5.00001, (2025, 5, 3)), row("6", june, "Fine", None, (2025, 8, 31, 23, 59)),
           row("7", june, "Fine", 1.0, (2025, 9, 1))]                                                      # a new arrival
    old, new = spark.createDataFrame(before, TYPED), spark.createDataFrame(now, TYPED)
    since = {"fines": dt.date(2025, 1, 1)}
    got = history.restatements({"fines": (old, new)}, dt.date(2025, 8, 31), since).collect()
    assert sorted(tuple(r) for r in got) == [
        ("fines", "1", may, "Fine", 2, 1, 20.0, 10.0), ("fines", "2", may, "Fine", 1, 1, 5.0, 7.5),
        ("fines", "3", may, "Fine", 1, 0, 5.0, 0.0), ("fines", "3", june, "Fine", 0, 1, 0.0, 5.0),
        ("fines", "6", june, "Fine", 0, 1, 0.0, 0.0)]
    assert history.restatements({"fines": (old, old)}, dt.date(2025, 8, 31), since).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_restatements_of_penalties(spark, data_root, folder):
    place = os.path.join(data_root, folder)
    groups = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for side, table in enumerate(("prev_penalties", "penalties")):
        for r in fac.penalty_events(read_table(spark, place, table).where("received_at < TIMESTAMP '2025-09-01 00:00:00Z'")).collect():
            group = groups[r.ccn, r.penalty_date, r.penalty_type]
            group[side] += 1
            group[2 + side] += r.fine_amount or 0.0
    want = {k: (*g[:2], round(g[2], 4), round(g[3], 4)) for k, g in groups.items() if g[0] != g[1] or abs(g[2] - g[3]) > 1e-4}
    got = {(r.ccn, r.event_date, r.item): (r.rows_before, r.rows_now, round(r.amount_before, 4), round(r.amount_now, 4))
           for r in jobs.extract_restatements(spark, place).where("source = 'penalties'").collect()}
    assert got == want and want


@pytest.mark.parametrize("n,same", [(700, 250), (6, 2), (1, 0), (0, 0)])
def test_nearest_rows_are_exact(spark, n, same):
    points = np.round(np.random.default_rng(5).normal(size=(n, 3)), 1)
    points[:same] = 0  # many rows at one point
    df = spark.createDataFrame([(f"{i:04}", p.tolist()) for i, p in enumerate(points)], "name string, place array<double>")
    found = defaultdict(list)
    for r in nearest_rows(df, "name", "place", 10, block_rows=60).orderBy("name", "rank").collect():
        found[r["name"]].append((r["rank"], r.peer, r.distance))
    gaps = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=-1))
    assert len(found) == (n if n > 1 else 0)
    for name, peers in found.items():
        others = np.delete(gaps[int(name)], int(name))
        assert [rank for rank, _, _ in peers] == list(range(1, min(10, n - 1) + 1))
        assert name not in {p for _, p, _ in peers} and len({p for _, p, _ in peers}) == len(peers)
        assert np.allclose([d for _, _, d in peers], np.sort(others)[:10])
        assert np.allclose([d for _, _, d in peers], [gaps[int(name), int(p)] for _, p, _ in peers])


def test_comparable_facilities(spark, sf001):
    cols = jobs.feat.imputed_features(jobs.MONTHS)
    rows = jobs.feature_numeric_imputation(spark, sf001).select("ccn", *cols).collect()
    values = np.array([[np.nan if r[c] is None else r[c] for c in cols] for r in rows], dtype=float)
    spread = values.std(axis=0)
    scaled = np.nan_to_num((values - values.mean(axis=0)) / np.where(spread > 0, spread, 1))
    place = {r.ccn: i for i, r in enumerate(rows)}
    got = jobs.comparable_facilities(spark, sf001).collect()
    assert len(got) == 10 * len(rows)
    for r in got:
        gaps = np.sqrt(((scaled - scaled[place[r.ccn]]) ** 2).sum(axis=1))
        assert r.distance == pytest.approx(gaps[place[r.peer_ccn]])
        assert r.distance == pytest.approx(np.sort(np.delete(gaps, place[r.ccn]))[r["rank"] - 1])
