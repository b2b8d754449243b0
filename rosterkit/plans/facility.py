"""Domain steps for care-facility extracts: each takes raw DataFrames and returns a clean one.

Every step derives the six-digit facility key ``ccn`` from the raw identifier, parses
text into typed values, and aggregates facts to one row per facility before anything is
joined, so joins only ever see entity-grain tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.functions import (
    clean_text, derive_key, parse_date, parse_flag, parse_number, rate_per, reader_nulls,
    severity_letter, severity_weight, valid_state, zscore,
)
from rosterkit.operators.events import event_rollup, in_lookback, sum_by_key
from rosterkit.operators.joins import join_lookup
from rosterkit.operators.records import first_per_key, last_per_key, latest_per_key, union_sources
from rosterkit.operators.roles import table_roles
from rosterkit.operators.stats import group_stats, mean_of_present
from rosterkit.sources.lookups import benchmark_table, direction_signs, measure_signs_table
from rosterkit.sources.sinks import cut_lineage

# The end of the extract month the shipped tables describe.
EXTRACT_AS_OF = dt.date(2025, 9, 30)
LOOKBACK_MONTHS = 36

ROSTER_TEXT = (
    "provider_name", "legal_business_name", "parent_organization_name", "address", "city",
)
ROSTER_CATEGORICAL = (
    "zip", "county", "ownership_type", "chain_owner", "in_hospital", "sprinkler_status",
    "resident_and_family_councils",
)
ROSTER_NUMERICS = (
    "number_of_certified_beds", "average_number_of_residents_per_day", "overall_rating",
    "staffing_rating", "rn_staffing_rating", "qm_rating",
)
ROSTER_COLUMNS = (
    "ccn", "line_no", "provider_name", "legal_business_name", "parent_organization_name",
    "address", "city", "state", "zip", "county", "ownership_type", "chain_owner", "in_hospital",
    "sprinkler_status", "resident_and_family_councils", *ROSTER_NUMERICS, "processing_date",
)


def keyed(df: DataFrame, table: str, key: str | None = None) -> Column:
    """The derived facility key of a raw extract, from its resolved key column."""
    src = key or table_roles(table, df.columns)["key"]
    if src is None:
        raise ValueError(f"{table}: no key column among {df.columns}")
    return derive_key(src)


# ---------------------------------------------------------------- roster

def clean_roster(provider_info: DataFrame, order_by: str = "line_no", key: str | None = None,
                 normalize: bool = True, columns=None, ignore_case: bool = False) -> DataFrame:
    """One cleaned row per facility: the first raw row by ``order_by`` wins.

    Rows without a key are dropped. Text is cleaned with case kept, the state is validated,
    the six roster numerics are parsed. Duplicates are removed before cleaning so the
    Unicode step only sees surviving rows. ``columns`` limits the output (and the
    expressions built) to those roster columns, in roster order; ``ccn`` is always kept.
    With ``ignore_case``, null words in text count in any case.
    """
    present = set(provider_info.columns)
    wanted = set(ROSTER_COLUMNS if columns is None else ["ccn", *columns])
    used = [c for c in provider_info.columns if c != "ccn" and (c == order_by or c in wanted & set(ROSTER_COLUMNS))]
    raw = provider_info.select(keyed(provider_info, "provider_info", key).alias("ccn"), *used)
    raw = first_per_key(raw.where(F.col("ccn").isNotNull()), ["ccn"], [order_by])
    exprs = []
    for c in ROSTER_COLUMNS:
        if c not in wanted:
            continue
        if c == "ccn" or c == order_by or c == "processing_date":
            if c in present or c == "ccn":
                exprs.append(F.col(c))
        elif c == "state":
            if c in present:
                exprs.append(valid_state(reader_nulls(c), normalize).alias(c))
        elif c in ROSTER_NUMERICS:
            if c in present:
                exprs.append(parse_number(c).alias(c))
        elif c in present:
            exprs.append(clean_text(reader_nulls(c), normalize, ignore_case=ignore_case).alias(c))
    return raw.select(*exprs)


def roster_core(provider_info: DataFrame, order_by: str = "line_no", keep_raw_state: bool = False) -> DataFrame:
    """Key, validated state and parsed numerics of the first row per facility (no free text).

    With ``keep_raw_state`` the first row's raw state text is kept as ``raw_state``.
    """
    k = keyed(provider_info, "provider_info")
    raw = provider_info.withColumn("ccn", k).where(F.col("ccn").isNotNull())
    cols = ["ccn", order_by, "state", *[c for c in ROSTER_NUMERICS if c in provider_info.columns]]
    raw = first_per_key(raw.select(*cols), ["ccn"], [order_by])
    extra = [F.col("state").alias("raw_state")] if keep_raw_state else []
    return raw.select("ccn", valid_state(reader_nulls("state")).alias("state"),
                      *[parse_number(c).alias(c) for c in ROSTER_NUMERICS if c in provider_info.columns], *extra)


# ---------------------------------------------------------------- penalties

def penalty_events(penalties: DataFrame, roles: dict | None = None) -> DataFrame:
    """Typed penalty rows: ccn (null kept), date, type, amount, denial flag, arrival time."""
    r = table_roles("penalties", penalties.columns, roles)
    cols = [keyed(penalties, "penalties", r["key"]).alias("ccn"),
            (parse_date(r["date"]) if r["date"] else F.lit(None).cast("date")).alias("penalty_date"),
            (F.col("penalty_type") if "penalty_type" in penalties.columns else F.lit(None).cast("string")).alias("penalty_type"),
            (parse_number(r["amount"]) if r["amount"] else F.lit(None).cast("double")).alias("fine_amount"),
            (parse_flag(r["flag"]) if r["flag"] else F.lit(0)).alias("payment_denial")]
    if "received_at" in penalties.columns:
        cols.append(F.col("received_at"))
    return penalties.select(*cols)


def penalty_rollup(penalties: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Per facility over the look-back: penalty count, fine total and any payment denial."""
    ev = penalty_events(penalties)
    ev = ev.where(F.col("ccn").isNotNull() & in_lookback("penalty_date", as_of, months))
    return event_rollup(ev, "ccn", "fine_amount", "payment_denial",
                        count_name=f"penalty_events_{months}mo",
                        amount_name=f"total_fines_usd_{months}mo",
                        flag_name="had_any_payment_denial")


# ---------------------------------------------------------------- citations

def citation_events(citations: DataFrame, roles: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed citation rows: ccn (null kept), survey date, severity letter and weight, arrival time, columns to ``keep``."""
    r = table_roles("health_citations", citations.columns, roles)
    sev = r["severity"]
    cols = [keyed(citations, "health_citations", r["key"]).alias("ccn"),
            (parse_date(r["date"]) if r["date"] else F.lit(None).cast("date")).alias("survey_date"),
            (severity_letter(sev) if sev else F.lit(None).cast("string")).alias("letter"),
            (severity_weight(sev) if sev else F.lit(0)).alias("weight")]
    if "received_at" in citations.columns:
        cols.append(F.col("received_at"))
    return citations.select(*cols, *keep)


def citation_severity_totals(citations: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Per facility, the sum of severity weights of citations in the look-back."""
    ev = citation_events(citations)
    ev = ev.where(F.col("ccn").isNotNull() & in_lookback("survey_date", as_of, months))
    return ev.groupBy("ccn").agg(F.sum("weight").cast("double").alias(f"severity_weight_sum_{months}mo"))


def citation_severity_rate(totals: DataFrame, roster: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Severity weight per 100 certified beds for each cited facility.

    Null when beds are missing or 0 or the facility has no roster row.
    """
    beds = roster.select("ccn", "number_of_certified_beds")
    return (totals.join(beds, "ccn", "left")
            .select("ccn", rate_per(f"severity_weight_sum_{months}mo", "number_of_certified_beds")
                    .alias("severity_rate_per_100_beds")))


# ---------------------------------------------------------------- surveys

def survey_recency(survey_dates: DataFrame, as_of: dt.date) -> DataFrame:
    """Per facility: the latest health inspection date over all rows, and days since it."""
    r = table_roles("survey_dates", survey_dates.columns)
    dates = [parse_date(c) for c in r["dates"]]
    if not dates:
        latest = F.lit(None).cast("date")
    elif len(dates) == 1:
        latest = dates[0]
    else:
        latest = F.greatest(*dates)
    rows = survey_dates.select(keyed(survey_dates, "survey_dates", r["key"]).alias("ccn"),
                               latest.alias("d")).where(F.col("ccn").isNotNull())
    out = rows.groupBy("ccn").agg(F.max("d").alias("last_health_survey_date"))
    return out.withColumn("days_since_last_health_survey",
                          F.datediff(F.lit(as_of), F.col("last_health_survey_date")))


def survey_count_totals(survey_summary: DataFrame) -> DataFrame:
    """Per facility, each survey counter summed over all inspection cycles (no look-back)."""
    r = table_roles("survey_summary", survey_summary.columns)
    counters = list(r["counters"])
    rows = survey_summary.select(keyed(survey_summary, "survey_summary", r["key"]).alias("ccn"),
                                 *[parse_number(c).alias(c) for c in counters]).where(F.col("ccn").isNotNull())
    return sum_by_key(rows, "ccn", counters)


# ---------------------------------------------------------------- value-based purchasing

def vbp_multiplier(vbp: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Per facility, the incentive multiplier of its first row, even when that one is null."""
    r = table_roles("vbp_performance", vbp.columns)
    value = parse_number(r["value"]) if r["value"] else F.lit(None).cast("double")
    rows = vbp.select(keyed(vbp, "vbp_performance", r["key"]).alias("ccn"), F.col(order_by),
                      value.alias("vbp_incentive_multiplier")).where(F.col("ccn").isNotNull())
    return first_per_key(rows, ["ccn"], [order_by]).select("ccn", "vbp_incentive_multiplier")


# ---------------------------------------------------------------- quality measures

MEASURE_SOURCES = ("claims", "mds")


def measure_rows(qm: DataFrame, source: str, table: str = "qm_claims",
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """One source's measure rows in long form: source, line_no, ccn, measure_id, value, periods."""
    r = table_roles(table, qm.columns)
    return qm.select(
        F.lit(source).alias("source"), F.col("line_no"),
        keyed(qm, table, r["key"]).alias("ccn"),
        F.col(r["measure"]).alias("measure_id"),
        (parse_number(r["value"]) if r["value"] else F.lit(None).cast("double")).alias("value"),
        (parse_date(r["period_start"]) if r["period_start"] else F.lit(None).cast("date")).alias("period_start"),
        (parse_date(r["period_end"]) if r["period_end"] else F.lit(None).cast("date")).alias("period_end"),
        *extra,
    )


def measures_long(qm_claims: DataFrame | None, qm_mds: DataFrame | None) -> DataFrame:
    """Claims and assessment measure rows stacked, values raw (no direction flip)."""
    parts = []
    if qm_claims is not None:
        parts.append(measure_rows(qm_claims, "claims", "qm_claims"))
    if qm_mds is not None:
        parts.append(measure_rows(qm_mds, "mds", "qm_mds"))
    if not parts:
        raise ValueError("no measure source given")
    return union_sources(parts)


def latest_measures(long: DataFrame) -> DataFrame:
    """Per (ccn, measure_id), the row with the latest period end.

    Dated rows beat undated ones; ties go to assessment (mds) rows over claims rows, then
    to the larger line number. The chosen value is kept even when null.
    """
    rows = long.where(F.col("ccn").isNotNull()).select(
        "ccn", "measure_id", "value", "period_end", "source", "line_no")
    return latest_per_key(rows, ["ccn", "measure_id"], "period_end",
                          [F.col("source") == F.lit("mds"), F.col("line_no")])


def measure_trend(long: DataFrame, signs: DataFrame) -> DataFrame:
    """Per facility and measure: the latest dated value, the value of the period before, and the change.

    Rows without a period end cannot be placed in time and are left out. Rows sharing a
    period are first reduced to one with the tie-breaks of the latest value (assessment
    rows over claims rows, then the larger line number), in an aggregate that partially
    combines before the shuffle. The two latest periods per (ccn, measure_id) are then
    kept by a ranking limited to 2, which Spark applies inside each partition before
    shuffling. ``change`` is latest minus previous, null without an earlier period or when
    either value is null; ``adjusted_change`` is ``sign * change``, positive when the
    measure moved the good way (down for lower-is-better measures).
    """
    rows = (long.where(F.col("ccn").isNotNull() & F.col("measure_id").isNotNull() & F.col("period_end").isNotNull())
            .select("ccn", "measure_id", "period_end", "value", "source", "line_no"))
    per_period = last_per_key(rows, ["ccn", "measure_id", "period_end"],
                              [F.col("source") == F.lit("mds"), F.col("line_no")])
    newest_first = Window.partitionBy("ccn", "measure_id").orderBy(F.col("period_end").desc())
    two = per_period.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= 2)
    pair = two.groupBy("ccn", "measure_id").agg(
        F.max("period_end").alias("latest_period_end"),
        F.max_by("value", "_rank").alias("_older_value"),
        F.min_by("value", "_rank").alias("latest_value"),
        F.count(F.lit(1)).alias("_periods"),
        F.min("period_end").alias("_older_period"))
    has_previous = F.col("_periods") == 2
    out = pair.select(
        "ccn", "measure_id", "latest_period_end", "latest_value",
        F.when(has_previous, F.col("_older_period")).alias("previous_period_end"),
        F.when(has_previous, F.col("_older_value")).alias("previous_value"))
    out = out.withColumn("change", F.col("latest_value") - F.col("previous_value"))
    return (out.join(signs, "measure_id", "left")
            .select("ccn", "measure_id", "latest_period_end", "latest_value", "previous_period_end",
                    "previous_value", "change",
                    (F.coalesce(F.col("sign"), F.lit(1)) * F.col("change")).alias("adjusted_change")))


def _scored_rows(latest: DataFrame, states: DataFrame, signs: DataFrame) -> DataFrame:
    return (latest.join(states, "ccn", "left")
            .join(signs, "measure_id", "left")
            .withColumn("sign", F.coalesce(F.col("sign"), F.lit(1))))


def peer_group_stats(latest: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean and sample deviation of latest values per (state, measure) and per measure.

    State rows use facilities with a state; national rows use every latest row, stateless
    and off-roster facilities included. Columns: keys, ``n``, ``mean``, ``std``.
    """
    return _group_statistics(latest.join(states, "ccn", "left"))


def _group_statistics(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    per_state = group_stats(rows.where(F.col("state").isNotNull()), ["state", "measure_id"], "value")
    national = group_stats(rows, ["measure_id"], "value")
    return per_state, national


def measure_peer_stats(latest: DataFrame, states: DataFrame, national_label: str = "US") -> DataFrame:
    """The state and national statistics in one table, national rows under ``national_label``."""
    per_state, national = peer_group_stats(latest, states)
    return per_state.unionByName(national.withColumn("state", F.lit(national_label)))


def peer_zscores(latest: DataFrame, states: DataFrame, signs: DataFrame) -> DataFrame:
    """Per facility, mean direction-adjusted z-scores against state peers and the nation.

    Statistics come from the data: per (state, measure) over facilities with a state, and
    per measure over all latest rows. z = sign * (value - mean) / std, null for a null
    value or a null or zero deviation.
    """
    rows = cut_lineage(_scored_rows(latest, states, signs))  # else each use parses the measures again
    per_state, national = _group_statistics(rows)
    st = per_state.select("state", "measure_id", F.col("mean").alias("s_mean"), F.col("std").alias("s_std"))
    us = national.select("measure_id", F.col("mean").alias("u_mean"), F.col("std").alias("u_std"))
    # a few measures hold all rows, so the rows aren't shuffled by measure
    z = (join_lookup(join_lookup(rows, st, ["state", "measure_id"]), us, ["measure_id"])
         .select("ccn",
                 (F.col("sign") * zscore("value", "s_mean", "s_std")).alias("qm_domain_z_state"),
                 (F.col("sign") * zscore("value", "u_mean", "u_std")).alias("qm_domain_z_us")))
    return mean_of_present(z, "ccn", ["qm_domain_z_state", "qm_domain_z_us"])


def benchmark_zscores(latest: DataFrame, states: DataFrame, signs: DataFrame,
                      benchmarks: DataFrame) -> DataFrame:
    """Per facility, mean direction-adjusted z-scores against published averages.

    A latest row matches the benchmark with the same state text and measure id; no match,
    a null statistic or a zero deviation gives a null score.
    """
    rows = _scored_rows(latest, states, signs)
    z = (rows.join(benchmarks, ["state", "measure_id"], "left")
         .select("ccn",
                 (F.col("sign") * zscore("value", "state_mean", "state_std")).alias("qm_domain_z_state"),
                 (F.col("sign") * zscore("value", "us_mean", "us_std")).alias("qm_domain_z_us")))
    return mean_of_present(z, "ccn", ["qm_domain_z_state", "qm_domain_z_us"])


def measure_scores(qm_claims: DataFrame | None, qm_mds: DataFrame | None, roster: DataFrame,
                   direction: DataFrame | None, state_averages: DataFrame | None) -> DataFrame:
    """Facility z-scores: against published averages when given, else against the data."""
    long = measures_long(qm_claims, qm_mds)
    latest = latest_measures(long)
    signs = measure_signs_table(long, None) if direction is None else direction_signs(direction)
    states = roster.select("ccn", "state")
    if state_averages is not None:
        return benchmark_zscores(latest, states, signs, benchmark_table(state_averages))
    return peer_zscores(latest, states, signs)
