"""Chain-level reports against pandas recomputations from the per-facility jobs."""

from __future__ import annotations

import math

from rosterkit.plans import jobs, reports
from rosterkit.sources.tables import read_table


def test_chain_quality_summary_matches_facility_jobs(spark, odd_dir):
    got = {r["chain"]: r.asDict() for r in jobs.chain_quality_summary(spark, odd_dir).collect()}

    pen = {r["chain"]: r.asDict() for r in jobs.chain_penalty_summary(spark, odd_dir).collect()}
    assert set(got) == set(pen)
    for chain, p in pen.items():
        for c in ("facilities", "beds", "penalty_events", "total_fines"):
            a, b = got[chain][c], p[c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (chain, c)

    members = reports.chain_members(read_table(spark, odd_dir, "provider_info")).toPandas()
    profile = jobs.facility_profile(spark, odd_dir).select("ccn", "qm_domain_z_state", "qm_domain_z_us").toPandas()
    weights = jobs.citation_severity_totals(spark, odd_dir).toPandas()
    m = members.merge(profile, on="ccn", how="left").merge(weights, on="ccn", how="left")
    wcol = [c for c in weights.columns if c.startswith("severity_weight_sum")][0]
    for chain, g in m.groupby("chain"):
        row = got[chain]
        assert row["scored_facilities"] == int(g["qm_domain_z_us"].notna().sum())
        for c, name in (("qm_domain_z_state", "mean_qm_z_state"), ("qm_domain_z_us", "mean_qm_z_us")):
            want = g[c].dropna().mean() if g[c].notna().any() else None
            assert (want is None and row[name] is None) or math.isclose(row[name], want, rel_tol=1e-9)
        bedded = g[g["beds"] > 0]
        want = 100.0 * bedded[wcol].fillna(0.0).sum() / bedded["beds"].sum() if len(bedded) else None
        assert (want is None and row["severity_per_100_beds"] is None) or math.isclose(
            row["severity_per_100_beds"], want, rel_tol=1e-9)
        assert math.isclose(row["severity_weight"], g[wcol].fillna(0.0).sum(), rel_tol=1e-9)
