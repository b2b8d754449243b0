"""Reports and analyses over the cleaned facility tables.

Fact rows are aggregated per facility (or per facility and period) before they meet the
roster, so the joins are entity-grain and a facility holding a large share of the rows
never lands whole in one join task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.functions import clean_text, clip, nfkd, parse_number, recode, severity_weight, title_case
from rosterkit.functions._cols import strip
from rosterkit.functions.text import WHITESPACE_RUN, ZERO_WIDTH_MARKS
from rosterkit.operators.events import in_lookback, windowed_counts
from rosterkit.operators.features import group_folds
from rosterkit.operators.records import first_per_key, last_per_key
from rosterkit.operators.stats import normal_equation_sums, ols_fit, solve_normal_equations
from rosterkit.plans import facility as fac
from rosterkit.plans.features import OWNERSHIP_RECODE
from rosterkit.sources.sinks import cut_lineage

NO_STATE = "none"
RATING_FEATURES = ("staffing_rating", "rn_staffing_rating", "qm_rating", "number_of_certified_beds")
RATING_TARGET = "overall_rating"


def states_or_none(roster: DataFrame) -> DataFrame:
    """``(ccn, state)`` with a missing or invalid state labelled ``none``."""
    return roster.select("ccn", F.coalesce(F.col("state"), F.lit(NO_STATE)).alias("state"))


def with_state(per_key: DataFrame, roster: DataFrame) -> DataFrame:
    """Attach each facility's state (``none`` when unknown) to facility-grain rows."""
    return (per_key.join(states_or_none(roster), "ccn", "left")
            .withColumn("state", F.coalesce(F.col("state"), F.lit(NO_STATE))))


# ---------------------------------------------------------------- roster distributions

def county_frequencies(roster: DataFrame) -> DataFrame:
    """Roster facilities per non-null cleaned county (case kept)."""
    return (roster.where(F.col("county").isNotNull()).groupBy("county")
            .agg(F.count(F.lit(1)).alias("facilities")))


def ownership_levels(roster: DataFrame) -> DataFrame:
    """Canonical ownership categories (title case, recoded, Unknown for null) and counts."""
    level = F.coalesce(recode(title_case("ownership_type"), OWNERSHIP_RECODE), F.lit("Unknown"))
    return roster.groupBy(level.alias("ownership_type")).agg(F.count(F.lit(1)).alias("facilities"))


def state_bed_quartiles(roster: DataFrame) -> DataFrame:
    """Per valid state: exact quartiles of beds and residents (linear interpolation)."""
    probs = [0.25, 0.5, 0.75]
    out = roster.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.percentile("number_of_certified_beds", probs).alias("b"),
        F.percentile("average_number_of_residents_per_day", probs).alias("r"))
    return out.select("state", *[F.col("b")[i].alias(f"beds_p{int(p * 100)}") for i, p in enumerate(probs)],
                      *[F.col("r")[i].alias(f"residents_p{int(p * 100)}") for i, p in enumerate(probs)])


def approx_state_bed_medians(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: exact facility count and an approximate median of beds (bounded sketch)."""
    rows = roster.where(F.col("state").isNotNull() & F.col("number_of_certified_beds").isNotNull())
    return rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("number_of_certified_beds", 0.5, accuracy).cast("double").alias("approx_median"))


# ---------------------------------------------------------------- models

def rating_regression(roster: DataFrame, target: str = RATING_TARGET,
                      features: Sequence[str] = RATING_FEATURES) -> DataFrame:
    """Least-squares fit of the overall rating on the other ratings and beds.

    The fit needs only the normal-equation sums, computed in one aggregate; the small
    system is solved on the driver. One row per term plus ``rows``, the training count.
    """
    coef, n = ols_fit(roster, target, list(features))
    terms = ["intercept", *features]
    rows = [(t, float(c) if c is not None else None) for t, c in zip(terms, coef)] + [("rows", float(n))]
    return roster.sparkSession.createDataFrame(rows, "term string, coefficient double")


def rating_model_state_cv(roster: DataFrame, k: int = 5, target: str = RATING_TARGET,
                          features: Sequence[str] = RATING_FEATURES) -> DataFrame:
    """Grouped cross-validation of the rating model: folds never split a state.

    Per-fold normal-equation sums come from one grouped aggregate; each fold's training
    sums are the total minus its own, so every model is fitted without another pass. The
    per-fold coefficients (k rows) are then broadcast to score the held-out rows.
    """
    features = list(features)
    complete = roster
    for c in [target, *features]:
        complete = complete.where(F.col(c).isNotNull())
    folded = group_folds(complete, "state", k)
    sums = {r["fold"]: r.asDict() for r in normal_equation_sums(folded, target, features, group="fold").collect()}
    p = len(features) + 1
    total = {key: sum((s[key] or 0.0) for s in sums.values()) for key in next(iter(sums.values())) if key != "fold"} \
        if sums else {}
    coef_rows = []
    for fold, s in sorted(sums.items()):
        train = {key: total[key] - (s[key] or 0.0) for key in total}
        if train["n"] <= 0:
            continue
        beta = solve_normal_equations(train, p)
        coef_rows.append((int(fold), int(train["n"]), *[float(b) for b in beta]))
    spark = roster.sparkSession
    schema = "fold int, train_rows long, " + ", ".join(f"b{i} double" for i in range(p))
    coefs = spark.createDataFrame(coef_rows, schema)
    pred = F.col("b0") + sum((F.col(f"b{i + 1}") * F.col(f).cast("double") for i, f in enumerate(features)), F.lit(0.0))
    scored = folded.join(F.broadcast(coefs), "fold", "inner")
    return scored.groupBy("fold").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg((F.col(target) - pred) ** 2)).alias("rmse"))


# ---------------------------------------------------------------- citations

def citation_rows(citations: DataFrame) -> DataFrame:
    """Typed citation rows with the key kept even when null."""
    return fac.citation_events(citations)


def approx_cited_facilities(citations: DataFrame, roster: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (state, survey year): exact citation count and an approximate distinct facility count."""
    ev = citation_rows(citations).where(F.col("ccn").isNotNull() & F.col("survey_date").isNotNull())
    per_key = ev.groupBy("ccn", F.year("survey_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    rows = with_state(per_key, roster)
    return rows.groupBy("state", "year").agg(
        F.sum("n").cast("long").alias("citations"),
        F.approx_count_distinct("ccn", rsd).cast("long").alias("facilities_estimate"))


def severity_mix_by_state(citations: DataFrame, roster: DataFrame, as_of: dt.date,
                          months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """Look-back citations per (state, severity letter); ``none`` for no letter or no state."""
    ev = citation_rows(citations).where(F.col("ccn").isNotNull() & in_lookback("survey_date", as_of, months))
    per_key = (ev.groupBy("ccn", F.coalesce(F.col("letter"), F.lit(NO_STATE)).alias("letter"))
               .agg(F.count(F.lit(1)).alias("n")))
    return (with_state(per_key, roster).groupBy("state", "letter")
            .agg(F.sum("n").cast("long").alias("citations")))


def monthly_citation_counts(citations: DataFrame) -> DataFrame:
    """Citations and distinct facilities per (survey month, severity weight), whole history."""
    ev = citation_rows(citations).where(F.col("survey_date").isNotNull())
    return ev.groupBy(F.trunc("survey_date", "month").alias("month"), F.col("weight").cast("int").alias("weight")).agg(
        F.count(F.lit(1)).alias("citations"), F.count_distinct("ccn").alias("facilities"))


def top_severity_by_state(rates: DataFrame, roster: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` facilities with the highest severity rate in each valid state.

    A row-number filter over a state window is planned as a group limit: each partition
    keeps its own top ``k`` per state before the shuffle, so a large state never arrives
    whole in one task.
    """
    rows = (rates.where(F.col("severity_rate_per_100_beds").isNotNull())
            .join(roster.select("ccn", "state").where(F.col("state").isNotNull()), "ccn", "inner"))
    w = Window.partitionBy("state").orderBy(F.col("severity_rate_per_100_beds").desc(), F.col("ccn").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("state", F.col("rank").cast("int"), "ccn",
                                                   "severity_rate_per_100_beds")


def deficiency_tag_catalog(citations: DataFrame) -> DataFrame:
    """Per deficiency tag: citations, facilities, mean weight and sorted distinct descriptions.

    One stored pre-aggregate per (tag, facility, raw description) feeds both the counts and the
    description list, so the citations are scanned and shuffled once, and descriptions are
    cleaned once per distinct raw value rather than once per citation.
    """
    tag = F.concat(strip("deficiency_prefix"), strip("deficiency_tag_number"))
    ev = citations.select(tag.alias("tag"), fac.keyed(citations, "health_citations").alias("ccn"),
                          severity_weight("scope_severity_code").alias("weight"), F.col("deficiency_description"))
    base = cut_lineage(ev.groupBy("tag", "ccn", "deficiency_description").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")))
    per_facility = base.groupBy("tag", "ccn").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
    stats = per_facility.groupBy("tag").agg(
        F.sum("n").cast("long").alias("citations"), F.count("ccn").alias("facilities"),
        (F.sum("w") / F.sum("n")).alias("mean_weight"))
    raw = base.select("tag", "deficiency_description").where(F.col("deficiency_description").isNotNull()).distinct()
    cleaned = raw.select("tag", clean_text("deficiency_description", null_tokens=()).alias("d"))
    # collect_set skips nulls; a null filter here would be pushed below the distinct and
    # run the Unicode step over every citation instead of every distinct description.
    descs = cleaned.groupBy("tag").agg(F.sort_array(F.collect_set("d")).alias("descriptions"))
    return (stats.join(descs, "tag", "left")
            .withColumn("descriptions", F.coalesce(F.col("descriptions"), F.array().cast("array<string>"))))


# ---------------------------------------------------------------- penalties

def chain_name(c) -> "F.Column":
    """Owning chain label: NFKD, no zero-width marks, single spaces, trimmed, upper-cased."""
    s = F.regexp_replace(nfkd(c), ZERO_WIDTH_MARKS, "")
    s = F.upper(F.trim(F.regexp_replace(s, WHITESPACE_RUN, " ")))
    return F.when(s != "", s)


def chain_members(provider_info: DataFrame) -> DataFrame:
    """Facilities that belong to an owning chain: ``ccn``, ``chain``, ``beds`` (first roster row)."""
    pi = provider_info.withColumn("ccn", fac.keyed(provider_info, "provider_info")).where(F.col("ccn").isNotNull())
    first = first_per_key(pi.select("ccn", "line_no", "parent_organization_name", "number_of_certified_beds"),
                          ["ccn"], ["line_no"])
    return first.select("ccn", chain_name("parent_organization_name").alias("chain"),
                        parse_number("number_of_certified_beds").alias("beds")).where(F.col("chain").isNotNull())


def chain_penalty_summary(provider_info: DataFrame, penalties: DataFrame, as_of: dt.date,
                          months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """Per owning chain: facilities, beds, and look-back penalties and fines of its facilities."""
    chains = chain_members(provider_info)
    rollup = fac.penalty_rollup(penalties, as_of, months)
    j = chains.join(rollup, "ccn", "left")
    return j.groupBy("chain").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("beds").alias("beds"),
        F.coalesce(F.sum(f"penalty_events_{months}mo"), F.lit(0)).cast("long").alias("penalty_events"),
        F.coalesce(F.sum(f"total_fines_usd_{months}mo"), F.lit(0.0)).alias("total_fines"))


def chain_quality_summary(provider_info: DataFrame, penalties: DataFrame, citations: DataFrame,
                          scores: DataFrame, as_of: dt.date, months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """Per owning chain: quality z-scores and citation severity next to penalties.

    ``scores`` holds per-facility ``qm_domain_z_state`` and ``qm_domain_z_us``. Every part
    is one row per facility before it meets the chain list, so the joins are 1:1 and the
    per-chain aggregate combines partial sums before the shuffle, whatever a chain's size.
    ``severity_per_100_beds`` pools the chain: look-back severity weight of its facilities
    with beds over their beds, times 100. Means skip facilities without a score.
    """
    chains = chain_members(provider_info)
    weight = f"severity_weight_sum_{months}mo"
    j = (chains.join(fac.penalty_rollup(penalties, as_of, months), "ccn", "left")
         .join(fac.citation_severity_totals(citations, as_of, months), "ccn", "left")
         .join(scores.select("ccn", "qm_domain_z_state", "qm_domain_z_us"), "ccn", "left"))
    with_beds = F.col("beds") > 0
    pooled_weight = F.sum(F.when(with_beds, F.coalesce(F.col(weight), F.lit(0.0))))
    pooled_beds = F.sum(F.when(with_beds, F.col("beds")))
    return j.groupBy("chain").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("beds").alias("beds"),
        F.count("qm_domain_z_us").alias("scored_facilities"),
        F.avg("qm_domain_z_state").alias("mean_qm_z_state"),
        F.avg("qm_domain_z_us").alias("mean_qm_z_us"),
        F.coalesce(F.sum(weight), F.lit(0.0)).alias("severity_weight"),
        (F.lit(100.0) * pooled_weight / pooled_beds).alias("severity_per_100_beds"),
        F.coalesce(F.sum(f"penalty_events_{months}mo"), F.lit(0)).cast("long").alias("penalty_events"),
        F.coalesce(F.sum(f"total_fines_usd_{months}mo"), F.lit(0.0)).alias("total_fines"))


def state_penalty_trend(penalties: DataFrame, roster: DataFrame) -> DataFrame:
    """Per (state, penalty year), whole history: penalties, fines, fine total, payment denials."""
    ev = fac.penalty_events(penalties).where(F.col("ccn").isNotNull() & F.col("penalty_date").isNotNull())
    per_key = ev.groupBy("ccn", F.year("penalty_date").alias("year")).agg(
        F.count(F.lit(1)).alias("penalties"),
        F.count_if(F.col("penalty_type") == "Fine").alias("fines"),
        F.sum("fine_amount").alias("total_fines"),
        F.count_if(F.col("penalty_type") == "Payment Denial").alias("denials"))
    return with_state(per_key, roster).groupBy("state", "year").agg(
        F.sum("penalties").cast("long").alias("penalties"),
        F.sum("fines").cast("long").alias("fines"),
        F.coalesce(F.sum("total_fines"), F.lit(0.0)).alias("total_fines"),
        F.sum("denials").cast("long").alias("denials"))


def lookback_sensitivity(penalties: DataFrame, as_of: dt.date, windows: Sequence[int] = (12, 24, 36)) -> DataFrame:
    """Per facility with any penalty: counts and fines under several look-back lengths."""
    ev = fac.penalty_events(penalties).where(F.col("ccn").isNotNull())
    out = windowed_counts(ev, "ccn", "penalty_date", as_of, windows, amount="fine_amount")
    return out.select("ccn", *[F.col(f"events_{m}").cast("long") for m in windows],
                      *[F.col(f"amount_{m}").alias(f"fines_{m}") for m in windows])


def twelve_month_periods(as_of: dt.date, n: int = 3) -> list[tuple[dt.date, dt.date]]:
    """The last ``n`` twelve-month periods ending at ``as_of``, newest first, inclusive."""
    out = []
    end = as_of
    for _ in range(n):
        leap_day = (end.month, end.day) == (2, 29)
        start = end.replace(year=end.year - 1, day=28 if leap_day else end.day) + dt.timedelta(days=1)
        out.append((start, end))
        end = start - dt.timedelta(days=1)
    return out


def repeat_penalty_facilities(penalties: DataFrame, as_of: dt.date, periods: int = 3) -> DataFrame:
    """Facilities penalized in each of the last ``periods`` twelve-month periods."""
    ev = fac.penalty_events(penalties).where(F.col("ccn").isNotNull() & F.col("penalty_date").isNotNull()
                                             & (F.col("penalty_date") <= F.lit(as_of)))
    bounds = twelve_month_periods(as_of, periods)
    counts = ev.groupBy("ccn").agg(*[
        F.count_if(F.col("penalty_date").between(F.lit(a), F.lit(b))).alias(f"penalties_p{i + 1}")
        for i, (a, b) in enumerate(bounds)])
    cond = F.lit(True)
    for i in range(periods):
        cond = cond & (F.col(f"penalties_p{i + 1}") > 0)
    return counts.where(cond)


# ---------------------------------------------------------------- measures

def clip_measure_scores(long: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Every measure row with its parsed score and the score clamped to the percent range."""
    return long.select("source", "line_no", "value", clip("value", lo, hi).alias("clipped"))


def cross_source_measure_conflicts(long: DataFrame) -> DataFrame:
    """(facility, measure, period end) triples both sources report, with both values."""
    rows = long.where(F.col("ccn").isNotNull() & F.col("period_end").isNotNull())
    keys = ["ccn", "measure_id", "period_end"]

    def side(source: str, name: str) -> DataFrame:
        part = rows.where(F.col("source") == source).select(*keys, "line_no", "value")
        return last_per_key(part, keys, ["line_no"]).select(*keys, F.col("value").alias(name))

    j = side("claims", "claims_value").join(side("mds", "mds_value"), keys, "inner")
    return j.withColumn("differs", ~F.col("claims_value").eqNullSafe(F.col("mds_value")))


def measure_coverage(long: DataFrame) -> DataFrame:
    """Per (source, measure): rows, facilities, latest period, facilities with a value, mean."""
    per_facility = long.where(F.col("ccn").isNotNull()).groupBy("source", "measure_id", "ccn").agg(
        F.count(F.lit(1)).alias("n"), F.max("period_end").alias("latest"),
        F.count("value").alias("n_values"), F.sum("value").alias("total"))
    return per_facility.groupBy("source", "measure_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("facilities"),
        F.max("latest").alias("latest_period"),
        F.count_if(F.col("n_values") > 0).alias("facilities_with_value"),
        F.try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"))


def approx_measure_deciles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per measure: exact count of values and approximate deciles from a mergeable sketch."""
    probs = [i / 10 for i in range(1, 10)]
    return long.where(F.col("value").isNotNull()).groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", probs, accuracy).alias("deciles"))


def benchmark_gap(peer_state_stats: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Data-derived state means beside published state means, full outer on (state, measure)."""
    data = peer_state_stats.select("state", "measure_id", F.col("mean").alias("data_mean"), F.col("n"))
    published = state_averages.select(F.upper(strip("state")).alias("state"), "measure_id",
                                      parse_number("state_mean").alias("published_mean"))
    j = data.join(published, ["state", "measure_id"], "full_outer")
    return j.select("state", "measure_id", "data_mean", "published_mean",
                    (F.col("data_mean") - F.col("published_mean")).alias("gap"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("facilities"))


def state_quality_summary(roster: DataFrame, penalty: DataFrame, severity: DataFrame, zscores: DataFrame,
                          months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """Per valid roster state: facilities, beds, penalties, fines, severity rate, mean z-score."""
    base = roster.where(F.col("state").isNotNull()).select("ccn", "state", "number_of_certified_beds")
    j = (base.join(penalty, "ccn", "left").join(severity, "ccn", "left").join(zscores, "ccn", "left"))
    beds = F.sum("number_of_certified_beds")
    sev = F.coalesce(F.sum(f"severity_weight_sum_{months}mo"), F.lit(0.0))
    return j.groupBy("state").agg(
        F.count(F.lit(1)).alias("facilities"),
        beds.alias("beds"),
        F.coalesce(F.sum(f"penalty_events_{months}mo"), F.lit(0)).cast("long").alias("penalty_events"),
        F.coalesce(F.sum(f"total_fines_usd_{months}mo"), F.lit(0.0)).alias("total_fines"),
        F.try_divide(sev * 100.0, F.when(beds != 0, beds)).alias("severity_per_100_beds"),
        F.avg("qm_domain_z_us").alias("mean_z_us"))
