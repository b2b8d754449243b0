"""Job entry points: each reads the extracts under ``data_dir`` and returns the job's result.

Every function has the signature ``(spark, data_dir, **options) -> DataFrame`` and reads
whole tables; nothing is sampled or capped. The look-back ends at ``as_of`` (by default
the end of the extract month) and spans ``months`` 30-day months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.operators import features as ops
from rosterkit.operators.neighbours import nearest_rows
from rosterkit.operators.stats import pair_correlations, target_correlations
from rosterkit.plans import audits, drift, history, reports, reviews, risk
from rosterkit.plans import facility as fac
from rosterkit.plans import features as feat
from rosterkit.sources.lookups import benchmark_table, direction_signs, measure_signs_table
from rosterkit.sources.sinks import cut_lineage
from rosterkit.sources.tables import read_table, read_tables

AS_OF = fac.EXTRACT_AS_OF
MONTHS = fac.LOOKBACK_MONTHS


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def roster_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned roster: one row per facility, first delivery wins."""
    return fac.clean_roster(_t(spark, data_dir, "provider_info"))


def penalty_rollup(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Per facility: look-back penalty count, fine total and payment-denial flag."""
    return fac.penalty_rollup(_t(spark, data_dir, "penalties"), as_of, months)


def survey_recency(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per facility: latest health inspection date and days since it."""
    return fac.survey_recency(_t(spark, data_dir, "survey_dates"), as_of)


def survey_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: inspection counters summed over all cycles (side table)."""
    return fac.survey_count_totals(_t(spark, data_dir, "survey_summary"))


def citation_severity_totals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             months: int = MONTHS) -> DataFrame:
    """Per facility: look-back sum of citation severity weights."""
    return fac.citation_severity_totals(_t(spark, data_dir, "health_citations"), as_of, months)


def citation_severity_rate(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           months: int = MONTHS) -> DataFrame:
    """Per cited facility: look-back severity weight per 100 certified beds."""
    totals = fac.citation_severity_totals(_t(spark, data_dir, "health_citations"), as_of, months)
    roster = fac.roster_core(_t(spark, data_dir, "provider_info"))
    return fac.citation_severity_rate(totals, roster, months)


def vbp_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: incentive multiplier of its first value-based purchasing row."""
    return fac.vbp_multiplier(_t(spark, data_dir, "vbp_performance"))


def quality_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and assessment measure rows stacked with parsed values and periods."""
    return fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds"))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.latest_measures(fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds")))


def latest_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and measure: the most recent reported value across both sources."""
    return _latest(spark, data_dir)


def measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and measure: change between the two latest reporting periods, direction-adjusted."""
    long = fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds"))
    return fac.measure_trend(long, _signs(spark, data_dir))


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.roster_core(_t(spark, data_dir, "provider_info")).select("ccn", "state")


def measure_direction_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported measure: -1 when lower is better, else 1."""
    long = (_t(spark, data_dir, "qm_claims").select("measure_id")
            .unionByName(_t(spark, data_dir, "qm_mds").select("measure_id")))
    return measure_signs_table(long, _t(spark, data_dir, "measure_direction"))


def _signs(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction_signs(_t(spark, data_dir, "measure_direction"))


def measure_peer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: mean measure z-scores against data-derived state and national statistics."""
    long = fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds"))
    return fac.peer_zscores(fac.latest_measures(long), _states(spark, data_dir), _signs(spark, data_dir))


def state_benchmarks_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published state and national averages, typed and keyed by (state, measure_id)."""
    return benchmark_table(_t(spark, data_dir, "state_averages"))


def measure_benchmark_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility: mean measure z-scores against the published averages."""
    long = fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds"))
    return fac.benchmark_zscores(fac.latest_measures(long), _states(spark, data_dir),
                                 _signs(spark, data_dir),
                                 benchmark_table(_t(spark, data_dir, "state_averages")))


def measure_peer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of latest measure values per state and nationally ('US')."""
    return fac.measure_peer_stats(_latest(spark, data_dir), _states(spark, data_dir), "US").select(
        "state", "measure_id", "n", "mean", "std")


def facility_profile(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Unimputed one-row profile per roster facility with every domain rollup."""
    return _profile(read_tables(spark, data_dir), as_of, months)


def _profile(tables: dict[str, DataFrame], as_of: dt.date, months: int) -> DataFrame:
    roster = fac.roster_core(tables["provider_info"]).select("ccn", "state", "number_of_certified_beds")
    return feat.facility_profile(tables, as_of, months, roster)


def _previous_tables(spark: SparkSession, data_dir: str, now: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Last month's extracts, named ``prev_...``; tables without such a copy serve both months."""
    previous = read_tables(spark, data_dir, [f"prev_{name}" for name in now])
    return now | {name.removeprefix("prev_"): df for name, df in previous.items()}


def monthly_profile_update(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                           previous_as_of: dt.date = dt.date(2025, 8, 31), months: int = MONTHS) -> DataFrame:
    """Bring last month's stored profiles up to this month; list the facilities that changed."""
    tables = read_tables(spark, data_dir)
    stored = cut_lineage(_profile(_previous_tables(spark, data_dir, tables), previous_as_of, months))
    new = cut_lineage(_profile(tables, as_of, months))
    changes = cut_lineage(history.profile_changes(stored, new))
    updated = cut_lineage(history.apply_changes(stored, new, changes))
    if not history.profile_changes(updated, new).isEmpty():
        raise RuntimeError("the updated profiles differ from a fresh build")
    return changes


def roster_history(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2025, 9, 1),
                   previous_month: dt.date = dt.date(2025, 8, 1)) -> DataFrame:
    """Versions of each facility's name, owner and size over last month's and this month's roster."""
    before, now = (fac.clean_roster(_t(spark, data_dir, name), columns=history.VERSION)
                   for name in ("prev_provider_info", "provider_info"))
    stored = cut_lineage(history.first_versions(before, previous_month))
    return cut_lineage(history.merge_month(stored, cut_lineage(now), month))


RISK_TABLES = ("provider_info", "penalties", "health_citations", "qm_claims", "qm_mds", "measure_direction")


def penalty_risk_panel(spark: SparkSession, data_dir: str, months: int = MONTHS) -> DataFrame:
    """What was known of each facility at four past dates, and whether a penalty followed."""
    return risk.risk_panel(read_tables(spark, data_dir, RISK_TABLES, optional=False), months=months)


def penalty_risk_scores(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Each roster facility's risk of a penalty in the coming year, learned from past years."""
    tables = read_tables(spark, data_dir, RISK_TABLES, optional=False)
    return risk.risk_scores(risk.risk_panel(tables, months=months), risk.risk_panel(tables, [as_of], months), months)


def facility_feature_table(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS,
                           min_count: int = feat.RARE_LEVEL_MIN_COUNT) -> DataFrame:
    """The full feature table: one cleaned, imputed, encoded row per roster facility."""
    return feat.feature_table(read_tables(spark, data_dir), as_of, months, min_count)


def feature_table_known_zeros(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                              months: int = MONTHS) -> DataFrame:
    """The feature table with no events read as zero and null words in any case as missing."""
    return feat.feature_table(read_tables(spark, data_dir), as_of, months, zero_events=True, ignore_case=True)


def feature_drift(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                  previous_as_of: dt.date = dt.date(2025, 8, 31), months: int = MONTHS) -> DataFrame:
    """Per feature: change of its median and missing rate since last month's extracts."""
    now = read_tables(spark, data_dir)
    before = _previous_tables(spark, data_dir, now)
    return drift.feature_drift(feat.unfilled_features(before, previous_as_of, months),
                               feat.unfilled_features(now, as_of, months), months)


def feature_numeric_imputation(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                               months: int = MONTHS) -> DataFrame:
    """Numeric half of the feature table: flags, then state and overall median filling."""
    tables = read_tables(spark, data_dir)
    roster = fac.roster_core(tables["provider_info"])
    profile = feat.facility_profile(tables, as_of, months, roster)
    cols = list(feat.imputed_features(months))
    # Each filling step aggregates the profile, so it is computed once.
    out = feat.impute_numerics(cut_lineage(profile.select("ccn", "state", *cols)), cols)
    return out.select("ccn", "state", *cols, *[f"{c}_was_missing" for c in cols])


def feature_categoricals(spark: SparkSession, data_dir: str, min_count: int = feat.RARE_LEVEL_MIN_COUNT) -> DataFrame:
    """Categorical half of the feature table: canonical levels, buckets, Unknown, frequencies."""
    cols = ["ccn", "state", "ownership_type", *feat.TITLE_CASED, "city", *feat.HIGH_CARDINALITY]
    roster = fac.clean_roster(_t(spark, data_dir, "provider_info"), columns=cols)
    out = feat.encode_categoricals(roster.select(*cols), min_count)
    return out.select(*cols, *[f"{c}_freq" for c in feat.HIGH_CARDINALITY])


def feature_manifest(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """The feature table's columns in order."""
    return feat.feature_manifest(feat.unfilled_features(read_tables(spark, data_dir), as_of, months), months)


def model_matrix(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Model-ready matrix from the feature table."""
    return feat.model_matrix(feat.feature_table(read_tables(spark, data_dir), as_of, months))


# ---------------------------------------------------------------- roster analyses


NUMERICS = list(fac.ROSTER_NUMERICS)


def _roster(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return fac.clean_roster(_t(spark, data_dir, "provider_info"), columns=columns)


def _core(spark: SparkSession, data_dir: str) -> DataFrame:
    return fac.roster_core(_t(spark, data_dir, "provider_info"))


def county_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster facilities per cleaned county value."""
    return reports.county_frequencies(_roster(spark, data_dir, "county"))


def state_bed_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: exact quartiles of beds and residents."""
    return reports.state_bed_quartiles(_core(spark, data_dir))


def rare_level_buckets(spark: SparkSession, data_dir: str, min_count: int = feat.RARE_LEVEL_MIN_COUNT) -> DataFrame:
    """County and zip with levels under ``min_count`` facilities replaced by Other."""
    r = _roster(spark, data_dir, "county", "zip").select("ccn", "county", "zip")
    return ops.bucket_rare(r, ["county", "zip"], min_count)


def frequency_encoding(spark: SparkSession, data_dir: str, min_count: int = feat.RARE_LEVEL_MIN_COUNT) -> DataFrame:
    """Bucketed, Unknown-filled county and zip encoded by how many facilities share them."""
    r = _roster(spark, data_dir, "county", "zip").select("ccn", "county", "zip")
    return ops.bucket_and_encode(r, ["county", "zip"], min_count).select("ccn", "county_freq", "zip_freq")


def roster_numeric_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster numerics flagged and filled by state median, then overall median."""
    out = feat.impute_numerics(_core(spark, data_dir), NUMERICS)
    return out.select("ccn", "state", *NUMERICS, *[f"{c}_was_missing" for c in NUMERICS])


MODE_COLUMNS = ["ownership_type", "chain_owner", "in_hospital", "sprinkler_status", "resident_and_family_councils"]


def roster_mode_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster categoricals with nulls filled by each column's most frequent value."""
    return ops.impute_mode(_roster(spark, data_dir, *MODE_COLUMNS).select("ccn", *MODE_COLUMNS), MODE_COLUMNS)


def low_card_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of the canonical low-cardinality levels, first sorted level dropped."""
    cats = feature_categoricals(spark, data_dir).select("ccn", *feat.LOW_CARDINALITY)
    return ops.one_hot(cats, list(feat.LOW_CARDINALITY), drop_first=True)


def standard_scaled_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster numerics centered and divided by their population deviation."""
    return ops.standard_scale(_core(spark, data_dir).select("ccn", *NUMERICS), NUMERICS)


def state_centered_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster numerics minus their state median."""
    core = _core(spark, data_dir).select("ccn", "state", *NUMERICS)
    # Valid state codes bound the group count, so the medians are broadcast.
    return ops.center_by_group(core, NUMERICS, "state", bounded_groups=True)


def roster_iqr_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster facilities inside the interquartile bounds of beds, then of residents."""
    cols = ["number_of_certified_beds", "average_number_of_residents_per_day"]
    return ops.iqr_filter(_core(spark, data_dir).select("ccn", *cols), cols)


def ownership_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical ownership categories and their facility counts."""
    return reports.ownership_levels(_roster(spark, data_dir, "ownership_type"))


def roster_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of roster numerics."""
    return pair_correlations(_core(spark, data_dir), NUMERICS)


def rating_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster numeric's correlation with the overall rating, ranked."""
    return target_correlations(_core(spark, data_dir), NUMERICS, "overall_rating")


def rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares model of the overall rating from the other ratings and beds."""
    return reports.rating_regression(_core(spark, data_dir))


def state_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validation folds that never split a state."""
    return ops.group_folds(_core(spark, data_dir).select("ccn", "state"), "state", k)


def rating_model_state_cv(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """State-grouped cross-validation of the rating model."""
    return reports.rating_model_state_cv(_core(spark, data_dir), k)


def approx_state_bed_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: exact facility count and approximate median beds."""
    return reports.approx_state_bed_medians(_core(spark, data_dir))


# ---------------------------------------------------------------- fact reports

def approx_cited_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: exact citations and approximate distinct cited facilities."""
    return reports.approx_cited_facilities(_t(spark, data_dir, "health_citations"), _core(spark, data_dir))


def approx_measure_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure: exact value count and approximate deciles."""
    return reports.approx_measure_deciles(quality_measures_long(spark, data_dir))


def severity_mix_by_state(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Look-back citations per state and severity letter."""
    return reports.severity_mix_by_state(_t(spark, data_dir, "health_citations"), _core(spark, data_dir), as_of, months)


def monthly_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations and facilities per survey month and severity weight."""
    return reports.monthly_citation_counts(_t(spark, data_dir, "health_citations"))


def top_severity_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` facilities with the highest severity rate in each state."""
    return reports.top_severity_by_state(citation_severity_rate(spark, data_dir), _core(spark, data_dir), k)


def deficiency_tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deficiency tags with counts, facilities, mean weight and distinct descriptions."""
    return reports.deficiency_tag_catalog(_t(spark, data_dir, "health_citations"))


def chain_penalty_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Per owning chain: facilities, beds, look-back penalties and fines."""
    return reports.chain_penalty_summary(_t(spark, data_dir, "provider_info"), _t(spark, data_dir, "penalties"),
                                         as_of, months)


def chain_quality_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                          months: int = MONTHS) -> DataFrame:
    """Per owning chain: mean quality z-scores and pooled severity per 100 beds next to penalties."""
    tables = read_tables(spark, data_dir)
    scores = fac.measure_scores(tables.get("qm_claims"), tables.get("qm_mds"), fac.roster_core(tables["provider_info"]),
                                tables.get("measure_direction"), tables.get("state_averages"))
    return reports.chain_quality_summary(tables["provider_info"], tables["penalties"], tables["health_citations"],
                                         scores, as_of, months)


def state_penalty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and year: penalties, fines, fine totals and denials."""
    return reports.state_penalty_trend(_t(spark, data_dir, "penalties"), _core(spark, data_dir))


def lookback_sensitivity(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per facility: penalty counts and fines over 12, 24 and 36 month look-backs."""
    return reports.lookback_sensitivity(_t(spark, data_dir, "penalties"), as_of)


def repeat_penalty_facilities(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Facilities penalized in each of the last three twelve-month periods."""
    return reports.repeat_penalty_facilities(_t(spark, data_dir, "penalties"), as_of)


def clip_measure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure row with its score clipped to 0-100."""
    return reports.clip_measure_scores(quality_measures_long(spark, data_dir))


def cross_source_measure_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility-measure-period triples both sources report, and whether they disagree."""
    return reports.cross_source_measure_conflicts(quality_measures_long(spark, data_dir))


def measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and measure: rows, facilities, latest period, facilities with values, mean."""
    return reports.measure_coverage(quality_measures_long(spark, data_dir))


def benchmark_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-derived state means of each measure against the published state means."""
    per_state, _ = fac.peer_group_stats(_latest(spark, data_dir), _states(spark, data_dir))
    return reports.benchmark_gap(per_state, _t(spark, data_dir, "state_averages"))


def state_quality_summary(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """State overview: facilities, beds, penalties, fines, severity rate, mean z-score."""
    core = _core(spark, data_dir)
    long = fac.measures_long(_t(spark, data_dir, "qm_claims"), _t(spark, data_dir, "qm_mds"))
    z = fac.peer_zscores(fac.latest_measures(long), core.select("ccn", "state"), _signs(spark, data_dir))
    return reports.state_quality_summary(
        core, fac.penalty_rollup(_t(spark, data_dir, "penalties"), as_of, months),
        fac.citation_severity_totals(_t(spark, data_dir, "health_citations"), as_of, months), z, months)


# ---------------------------------------------------------------- case review

def measure_warning_power(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per measure: how well its value known before an inspection warns of serious findings there."""
    sources = {"claims": "qm_claims", "mds": "qm_mds"}
    rows = [fac.measure_rows(_t(spark, data_dir, table), source, table, ("received_at",)) for source, table in sources.items()]
    long = rows[0].unionByName(rows[1])
    readings = cut_lineage(reviews.inspection_readings(_t(spark, data_dir, "health_citations"), long, as_of))
    return reviews.warning_power(readings, long.select("measure_id"), _signs(spark, data_dir))


def extract_restatements(spark: SparkSession, data_dir: str, until: dt.date = dt.date(2025, 8, 31)) -> DataFrame:
    """Penalties, citations and scores that the publisher revised or withdrew since the last extract."""
    def penalties(df: DataFrame) -> DataFrame:
        return fac.penalty_events(df).selectExpr("ccn", "penalty_date AS event_date", "penalty_type AS item", "fine_amount AS amount", "received_at")

    def citations(df: DataFrame) -> DataFrame:
        return reviews.tagged_citations(df).selectExpr("ccn", "survey_date AS event_date", "tag AS item", "weight AS amount", "received_at")

    def scores(df: DataFrame) -> DataFrame:
        return fac.measure_rows(df, "", extra=("received_at",)).selectExpr(
            "ccn", "period_end AS event_date", "measure_id AS item", "value AS amount", "received_at")

    typed = {"penalties": penalties, "health_citations": citations, "qm_claims": scores, "qm_mds": scores}
    extracts = {name: (read(_t(spark, data_dir, f"prev_{name}")), read(_t(spark, data_dir, name))) for name, read in typed.items()}
    window = {"health_citations": dt.date(2022, 7, 1), "qm_claims": dt.date(2023, 7, 1), "qm_mds": dt.date(2023, 7, 1)}
    return history.restatements(extracts, until, window)


def comparable_facilities(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS, peers: int = 10) -> DataFrame:
    """The facilities most like each roster facility over all filled numeric features, nearest first."""
    cols = list(feat.imputed_features(months))
    scaled = ops.standard_scale(cut_lineage(feature_numeric_imputation(spark, data_dir, as_of, months)), cols)
    point = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in cols])
    near = nearest_rows(scaled.select("ccn", point.alias("point")), "ccn", "point", peers)
    return near.withColumnRenamed("peer", "peer_ccn")


def penalty_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per facility and penalty day: fines, and the citations of the 90 days before."""
    return reviews.penalty_causes(_t(spark, data_dir, "penalties"), _t(spark, data_dir, "health_citations"))


def repeat_deficiency_spells(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Spells in which a facility is cited for the same deficiency again within 15 months."""
    return reviews.repeat_spells(_t(spark, data_dir, "health_citations"), as_of)


def regional_totals(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """Facilities, chains, beds and penalties of the nation, each state, county and facility."""
    return reviews.regional_totals(_t(spark, data_dir, "provider_info"), _t(spark, data_dir, "penalties"), as_of, months)


def deficiency_spread(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2016, 12, 1),
                      last: dt.date = dt.date(2025, 9, 1)) -> DataFrame:
    """Per deficiency and month: facilities cited in the twelve months up to it, from stored monthly summaries."""
    return reviews.spread_over_months(cut_lineage(reviews.monthly_sketches(_t(spark, data_dir, "health_citations"))), first, last)


def facility_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All penalties and citations with every column of their source, also those no job knows."""
    return cut_lineage(reviews.event_log({name: _t(spark, data_dir, name) for name in ("penalties", "health_citations")}))


# ---------------------------------------------------------------- audits

RAW_FACTS = ("provider_info", "penalties", "survey_dates", "survey_summary", "health_citations",
             "vbp_performance", "qm_claims", "qm_mds")
ALL_RAW = (*RAW_FACTS, "state_averages", "measure_direction")
DATE_COLUMNS = {
    "penalties": ["penalty_date"],
    "survey_dates": ["health_survey_date", "prior_health_survey_date", "fire_safety_survey_date"],
    "survey_summary": ["health_survey_date"],
    "health_citations": ["survey_date", "correction_date"],
    "qm_claims": ["period_start_date", "period_end_date"],
    "qm_mds": ["period_start_date", "period_end_date"],
}
NUMERIC_COLUMNS = {
    "provider_info": NUMERICS,
    "penalties": ["fine_amount"],
    "survey_summary": ["deficiency_count", "complaint_count", "revisit_count", "fire_deficiency_count"],
    "vbp_performance": ["performance_score", "incentive_payment_multiplier"],
    "qm_claims": ["score"],
    "qm_mds": ["score"],
    "state_averages": ["state_mean", "state_std", "us_mean", "us_std"],
}
TEXT_COLUMNS = ["provider_name", "legal_business_name", "parent_organization_name", "address", "city", "county",
                "zip", "ownership_type", "chain_owner", "in_hospital", "sprinkler_status",
                "resident_and_family_councils"]


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the raw extracts: rows, nulls and reader null markers."""
    return audits.null_marker_counts(read_tables(spark, data_dir, RAW_FACTS), RAW_FACTS)


def header_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snake-case headers of every raw extract, rejecting collisions."""
    return audits.header_snake_case(spark, read_tables(spark, data_dir, ALL_RAW), ALL_RAW)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column plays each role in each extract."""
    return audits.column_roles(spark, read_tables(spark, data_dir, RAW_FACTS))


def text_cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roster text column: values changed or nulled by cleaning, and non-ASCII values."""
    return audits.text_cleaning_changes(_t(spark, data_dir, "provider_info"), TEXT_COLUMNS)


def state_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state spellings that fail validation, with counts."""
    return audits.state_code_audit(_t(spark, data_dir, "provider_info"))


def denial_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment-denial spellings with counts and the flag each yields."""
    return audits.denial_flag_values(_t(spark, data_dir, "penalties"))


def severity_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw severity spellings with counts, letter and weight."""
    return audits.severity_code_audit(_t(spark, data_dir, "health_citations"))


def ccn_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility keys reached from several distinct raw identifiers."""
    return audits.ccn_key_collisions(read_tables(spark, data_dir, RAW_FACTS), RAW_FACTS)


def date_parse_audit(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per raw date column: present, failed and future values."""
    return audits.date_parse_audit(read_tables(spark, data_dir, list(DATE_COLUMNS)), DATE_COLUMNS, as_of)


def numeric_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw numeric column: present values and parse failures."""
    return audits.numeric_parse_audit(read_tables(spark, data_dir, list(NUMERIC_COLUMNS)), NUMERIC_COLUMNS)


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact extract: exact repeated rows and the largest copy count."""
    names = ("penalties", "survey_dates", "survey_summary", "health_citations")
    return audits.repeated_row_counts(read_tables(spark, data_dir, names), names)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and arrival year: rows arriving over a year after their event."""
    dates = {"penalties": "penalty_date", "health_citations": "survey_date",
             "qm_claims": "period_end_date", "qm_mds": "period_end_date"}
    return audits.late_arrival_report(read_tables(spark, data_dir, list(dates)), dates)


def unrostered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact extract: rows and facilities naming a facility missing from the roster."""
    return audits.unrostered_activity(read_tables(spark, data_dir, RAW_FACTS), audits.FACT_TABLES)


def roster_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities delivered more than once and whether the copies disagree."""
    return audits.roster_duplicate_conflicts(_t(spark, data_dir, "provider_info"))


def roster_quality_checks(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Violation counts of the data-quality rules."""
    return audits.roster_quality_checks(read_tables(spark, data_dir), as_of)


def run_report(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, months: int = MONTHS) -> DataFrame:
    """One-row build summary: roster rows, keyless rows, facilities and feature rows."""
    tables = read_tables(spark, data_dir)
    # Filling and encoding keep every row, so the rows are counted before them.
    return audits.run_report(tables["provider_info"], feat.unfilled_features(tables, as_of, months))
