"""Invariants over every job on the odd-rows copy: keys unique, no NaN, partition-independent.

Also plan checks: Python runs only where text is Unicode-normalized, and per-key selection
uses aggregates rather than windows.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import jobs

KEYS = {
    "roster_clean": ["ccn"], "penalty_rollup": ["ccn"], "survey_recency": ["ccn"], "survey_count_totals": ["ccn"],
    "citation_severity_totals": ["ccn"], "citation_severity_rate": ["ccn"], "vbp_multiplier": ["ccn"],
    "quality_measures_long": ["source", "line_no"], "latest_measure_values": ["ccn", "measure_id"],
    "measure_direction_signs": ["measure_id"], "measure_peer_zscores": ["ccn"],
    "state_benchmarks_clean": ["state", "measure_id"], "measure_benchmark_zscores": ["ccn"],
    "measure_peer_stats": ["state", "measure_id"], "facility_profile": ["ccn"], "facility_feature_table": ["ccn"],
    "feature_numeric_imputation": ["ccn"], "feature_categoricals": ["ccn"], "county_frequencies": ["county"],
    "state_bed_quartiles": ["state"], "rare_level_buckets": ["ccn"], "frequency_encoding": ["ccn"],
    "roster_numeric_imputation": ["ccn"], "roster_mode_imputation": ["ccn"], "low_card_one_hot": ["ccn"],
    "standard_scaled_numerics": ["ccn"], "state_centered_numerics": ["ccn"], "roster_iqr_filter": ["ccn"],
    "ownership_levels": ["ownership_type"], "roster_correlations": ["col_a", "col_b"],
    "rating_correlations": ["feature"], "rating_regression": ["term"], "state_folds": ["ccn"],
    "rating_model_state_cv": ["fold"], "approx_state_bed_medians": ["state"],
    "approx_cited_facilities": ["state", "year"], "approx_measure_deciles": ["measure_id"],
    "severity_mix_by_state": ["state", "letter"], "monthly_citation_counts": ["month", "weight"],
    "top_severity_by_state": ["state", "rank"], "deficiency_tag_catalog": ["tag"], "chain_penalty_summary": ["chain"],
    "state_penalty_trend": ["state", "year"], "lookback_sensitivity": ["ccn"], "repeat_penalty_facilities": ["ccn"],
    "clip_measure_scores": ["source", "line_no"], "cross_source_measure_conflicts": ["ccn", "measure_id", "period_end"],
    "measure_coverage": ["source", "measure_id"], "benchmark_gap": ["state", "measure_id"],
    "state_quality_summary": ["state"], "null_marker_counts": ["table_name", "column_name"],
    "header_snake_case": ["table_name", "position"], "text_cleaning_changes": ["column_name"],
    "state_code_audit": ["raw_state"], "denial_flag_values": ["raw_value"], "severity_code_audit": ["raw_value"],
    "ccn_key_collisions": ["ccn"], "date_parse_audit": ["table_name", "column_name"],
    "numeric_parse_audit": ["table_name", "column_name"], "repeated_row_counts": ["table_name"],
    "late_arrival_report": ["table_name", "arrival_year"], "unrostered_activity": ["table_name"],
    "roster_duplicate_conflicts": ["ccn"], "roster_quality_checks": ["rule"], "model_matrix": ["ccn"],
    "roster_history": ["ccn", "valid_from"], "monthly_profile_update": ["ccn"],
    "penalty_risk_panel": ["ccn", "as_of"], "penalty_risk_scores": ["ccn"],
    "column_roles": ["table_name", "role", "column_name"], "feature_manifest": ["position"], "run_report": [],
    "measure_trend": ["ccn", "measure_id"], "chain_quality_summary": ["chain"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique_and_no_nan(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    keys = KEYS[name]
    doubles = [c for c, t in df.dtypes if t == "double"]
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   *([F.count_distinct(F.struct(*keys)).alias("k")] if keys else []),
                   *[F.count_if(F.isnan(c)).alias(f"nan_{i}") for i, c in enumerate(doubles)]).first()
    if keys:
        assert stats["n"] == stats["k"], f"{name}: repeated keys"
    else:
        assert stats["n"] == 1
    assert all(stats[f"nan_{i}"] == 0 for i in range(len(doubles))), f"{name}: NaN in output"


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", ["feature_numeric_imputation", "latest_measure_values", "deficiency_tag_catalog",
                                  "top_severity_by_state", "frequency_encoding", "measure_trend"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(getattr(jobs, name)(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(getattr(jobs, name)(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,python", [
    ("roster_clean", True), ("deficiency_tag_catalog", True), ("facility_profile", True),
    ("penalty_rollup", False), ("citation_severity_rate", False), ("citation_severity_totals", False),
    ("latest_measure_values", False), ("lookback_sensitivity", False), ("monthly_citation_counts", False),
])
def test_python_only_for_unicode_normalization(spark, odd_dir, name, python):
    """Only text cleaning (free text or state codes) runs Python, and then as Arrow batches."""
    p = plan(getattr(jobs, name)(spark, odd_dir))
    assert "BatchEvalPython" not in p
    assert ("ArrowEvalPython" in p) == python


@pytest.mark.parametrize("name", ["roster_clean", "latest_measure_values", "vbp_multiplier", "facility_profile"])
def test_per_key_selection_uses_no_window(spark, odd_dir, name):
    assert "Window" not in plan(getattr(jobs, name)(spark, odd_dir))


def test_trend_ranking_is_limited_before_the_shuffle(spark, odd_dir):
    """The two-latest-periods ranking keeps at most two rows per key in each map partition."""
    p = plan(jobs.measure_trend(spark, odd_dir))
    assert p.count("WindowGroupLimit") >= 2
