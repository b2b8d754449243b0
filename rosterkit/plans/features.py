"""The facility feature table (one imputed, encoded row per roster facility) and model matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from rosterkit.functions import recode, title_case
from rosterkit.operators.features import (
    bucket_and_encode, fill_unknown, impute_global_median, impute_group_median, impute_mode,
    iqr_filter, missing_flags, one_hot, standard_scale,
)
from rosterkit.plans.facility import (
    LOOKBACK_MONTHS, ROSTER_NUMERICS, citation_severity_rate, citation_severity_totals,
    clean_roster, measure_scores, penalty_rollup, survey_recency, vbp_multiplier,
)
from rosterkit.sources.sinks import cut_lineage

# Title-cased ownership spellings and their canonical category; other values pass through.
OWNERSHIP_RECODE = {
    "Government - Federal": "Government",
    "Government - State": "Government",
    "Government - County": "Government",
    "For Profit": "For-Profit",
    "Non Profit": "Non-Profit",
}
TITLE_CASED = ("chain_owner", "in_hospital", "sprinkler_status", "resident_and_family_councils")
LOW_CARDINALITY = ("state", "ownership_type", "chain_owner", "in_hospital", "sprinkler_status",
                   "resident_and_family_councils")
HIGH_CARDINALITY = ("county", "zip")
CATEGORICAL = ("ownership_type", *TITLE_CASED, "city", *HIGH_CARDINALITY)
RARE_LEVEL_MIN_COUNT = 50
# One column of each rollup in which a facility without a row had no events.
EVENT_FEATURES = {"had_any_payment_denial", "severity_rate_per_100_beds"}


def domain_features(months: int = LOOKBACK_MONTHS) -> tuple[str, ...]:
    """Facility-level numerics the domain rollups add to the roster."""
    return (f"penalty_events_{months}mo", f"total_fines_usd_{months}mo", "days_since_last_health_survey",
            "severity_rate_per_100_beds", "vbp_incentive_multiplier", "qm_domain_z_state", "qm_domain_z_us")


def imputed_features(months: int = LOOKBACK_MONTHS) -> tuple[str, ...]:
    """The thirteen numerics that get a missing flag and median imputation."""
    return (*ROSTER_NUMERICS, *domain_features(months))


def feature_columns(months: int = LOOKBACK_MONTHS) -> list[str]:
    """Feature-table columns in order (40 when every input is present)."""
    imputed = imputed_features(months)
    return ["ccn", "state", *ROSTER_NUMERICS, "ownership_type", *TITLE_CASED, "city", *HIGH_CARDINALITY,
            f"penalty_events_{months}mo", f"total_fines_usd_{months}mo", "had_any_payment_denial",
            "last_health_survey_date", "days_since_last_health_survey", "severity_rate_per_100_beds",
            "vbp_incentive_multiplier", "qm_domain_z_state", "qm_domain_z_us",
            *[f"{c}_was_missing" for c in imputed], *[f"{c}_freq" for c in HIGH_CARDINALITY]]


def facility_parts(tables: dict[str, DataFrame], roster: DataFrame, as_of: dt.date,
                   months: int = LOOKBACK_MONTHS) -> list[DataFrame]:
    """The per-facility rollups of every present fact extract, each keyed by ``ccn``."""
    parts = []
    if "penalties" in tables:
        parts.append(penalty_rollup(tables["penalties"], as_of, months))
    if "survey_dates" in tables:
        parts.append(survey_recency(tables["survey_dates"], as_of))
    if "health_citations" in tables:
        totals = citation_severity_totals(tables["health_citations"], as_of, months)
        parts.append(citation_severity_rate(totals, roster, months))
    if "vbp_performance" in tables:
        parts.append(vbp_multiplier(tables["vbp_performance"]))
    if "qm_claims" in tables or "qm_mds" in tables:
        parts.append(measure_scores(tables.get("qm_claims"), tables.get("qm_mds"), roster,
                                    tables.get("measure_direction"), tables.get("state_averages")))
    return parts


def facility_profile(tables: dict[str, DataFrame], as_of: dt.date, months: int = LOOKBACK_MONTHS,
                     roster: DataFrame | None = None, zero_events: bool = False) -> DataFrame:
    """One unimputed row per roster facility with every domain rollup left-joined on ``ccn``.

    All parts are aggregated to one row per facility first, so each join is 1:1; the parts
    come out of aggregates hash-partitioned on ``ccn``, so the joins need no further shuffle
    of the roster side beyond its own. With ``zero_events``, a facility without penalties or
    citations in the look-back gets zeros for them instead of nulls.
    """
    roster = roster if roster is not None else clean_roster(tables["provider_info"])
    out = roster
    for part in facility_parts(tables, roster, as_of, months):
        if zero_events and not EVENT_FEATURES.isdisjoint(part.columns):
            out = join_or_zero(out, part)
        else:
            out = out.join(part, "ccn", "left")
    return out


def join_or_zero(df: DataFrame, part: DataFrame) -> DataFrame:
    """Left-join ``part`` on ``ccn``; rows without a match get zeros, matched nulls stay."""
    joined = df.join(part.withColumn("_matched", F.lit(True)), "ccn", "left")
    return joined.withColumns({
        f.name: F.when(F.col("_matched").isNull(), F.lit(0).cast(f.dataType)).otherwise(F.col(f.name))
        for f in part.schema.fields if f.name != "ccn"}).drop("_matched")


def canonical_categoricals(df: DataFrame) -> DataFrame:
    """Title-case low-cardinality text and recode ownership spellings to canonical labels."""
    changes = {}
    if "ownership_type" in df.columns:
        changes["ownership_type"] = recode(title_case("ownership_type"), OWNERSHIP_RECODE)
    for c in TITLE_CASED:
        if c in df.columns:
            changes[c] = title_case(c)
    return df.withColumns(changes)


def encode_categoricals(df: DataFrame, min_count: int = RARE_LEVEL_MIN_COUNT) -> DataFrame:
    """Canonical levels, rare county/zip levels to Other, nulls to Unknown, frequency codes."""
    df = canonical_categoricals(df)
    high = [c for c in HIGH_CARDINALITY if c in df.columns]
    text = [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name != "ccn" and f.name not in high]
    df = bucket_and_encode(df, high, min_count=min_count, other="Other", unknown="Unknown")
    return fill_unknown(df, text)


def impute_numerics(df: DataFrame, cols, by: str = "state") -> DataFrame:
    """Missing flags, then state-median filling, then overall-median filling."""
    cols = [c for c in cols if c in df.columns]
    flagged = missing_flags(df, cols)
    if by in df.columns:
        # Group medians are keyed by validated state codes, a set of at most 56 values.
        return impute_group_median(flagged, cols, by, bounded_groups=True)
    return impute_global_median(flagged, cols)


def unfilled_features(tables: dict[str, DataFrame], as_of: dt.date, months: int = LOOKBACK_MONTHS,
                      roster: DataFrame | None = None, zero_events: bool = False,
                      ignore_case: bool = False) -> DataFrame:
    """The feature table's columns before any filling or encoding."""
    wanted = ["ccn", "state", *ROSTER_NUMERICS, "ownership_type", *TITLE_CASED, "city", *HIGH_CARDINALITY]
    roster = roster if roster is not None else clean_roster(
        tables["provider_info"], columns=wanted, ignore_case=ignore_case)
    base_cols = [c for c in wanted if c in roster.columns]
    return facility_profile(tables, as_of, months, roster.select(*base_cols), zero_events)


def feature_table(tables: dict[str, DataFrame], as_of: dt.date, months: int = LOOKBACK_MONTHS,
                  min_count: int = RARE_LEVEL_MIN_COUNT, roster: DataFrame | None = None,
                  zero_events: bool = False, ignore_case: bool = False) -> DataFrame:
    """The whole build: one cleaned, imputed, encoded feature row per roster facility.

    The joined profile is materialized once (in the cluster's checkpoint folder) because
    the imputation and encoding steps each aggregate it and join back. ``zero_events`` reads
    no penalties or citations as zero, and ``ignore_case`` null words in any case as missing.
    """
    profile = cut_lineage(unfilled_features(tables, as_of, months, roster, zero_events, ignore_case))
    # Numerics are imputed while a missing state is still null, so stateless rows fall
    # through to the overall median instead of forming an "Unknown" state group.
    out = impute_numerics(profile, imputed_features(months))
    out = encode_categoricals(out, min_count)
    wanted = [c for c in feature_columns(months) if c in out.columns]
    return out.select(*wanted)


def feature_manifest(unfilled: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """One row per feature-table column, in order: ``position``, ``feature``.

    Takes the features before filling (or the finished table): names need no data.
    """
    names = [c for c in feature_columns(months)
             if c.removesuffix("_was_missing").removesuffix("_freq") in unfilled.columns]
    rows = [(i + 1, c) for i, c in enumerate(names)]
    return unfilled.sparkSession.createDataFrame(rows, "position int, feature string")


def model_matrix(features: DataFrame, iqr_columns=("number_of_certified_beds", "average_number_of_residents_per_day"),
                 low_cardinality=LOW_CARDINALITY) -> DataFrame:
    """Model-ready matrix: impute, drop IQR outliers, one-hot encode, scale numerics.

    Numerics still null get the column median and categoricals the mode; rows outside the
    interquartile bounds of ``iqr_columns`` are dropped one column after another; the
    low-cardinality columns become 0/1 indicators (first sorted level dropped); continuous
    numerics are standardized with the population deviation. The key passes through, flags
    stay 0/1, and free text, dates and the raw high-cardinality levels are left out (their
    frequency codes stay).
    """
    # IQR bounds and one-hot levels each run a job over the table: materialize it once.
    features = cut_lineage(features)
    numeric = [f.name for f in features.schema.fields
               if f.dataType.simpleString() in ("double", "bigint", "int") and f.name != "ccn"]
    flags = [c for c in numeric if c.endswith("_was_missing") or c == "had_any_payment_denial"]
    continuous = [c for c in numeric if c not in flags]
    cats = [c for c in low_cardinality if c in features.columns]
    df = features.select("ccn", *cats, *numeric)
    df = impute_global_median(df, continuous)
    df = impute_mode(df, [*cats, *flags])
    df = iqr_filter(df, [c for c in iqr_columns if c in df.columns])
    df = one_hot(df, cats, drop_first=True)
    df = df.withColumns({c: F.col(c).cast("double") for c in continuous})
    return standard_scale(df, continuous)
