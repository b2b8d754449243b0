"""Risk of a penalty in the coming year, learned from what was known at past dates.

Penalties and citations are read once for all dates: a facility's totals at every date are
conditional aggregates of the same rows, so a facility with very many rows is combined
before the shuffle. Measures are parsed once and stored; each date reads the stored copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions.dates import utc_date
from rosterkit.operators.events import in_lookback
from rosterkit.operators.features import standard_scale
from rosterkit.plans import facility as fac
from rosterkit.sources.lookups import direction_signs
from rosterkit.sources.sinks import cut_lineage

PANEL_DATES = tuple(dt.date(year, 9, 30) for year in range(2021, 2025))
NEXT_YEAR_DAYS = 365
LABEL = "penalized_next_year"
WEIGHT_PENALTY = 0.005  # times the sum of squared weights, in the model's loss


def risk_features(months: int = fac.LOOKBACK_MONTHS) -> list[str]:
    return [f"penalty_events_{months}mo", f"total_fines_usd_{months}mo", "had_any_payment_denial",
            f"severity_weight_sum_{months}mo", "qm_domain_z_us"]


def received_by(as_of: dt.date) -> Column:
    return utc_date("received_at") <= F.lit(as_of)


def totals_at(events: DataFrame, dates: Sequence[dt.date], totals: Callable[[dt.date], dict[str, Column]]) -> DataFrame:
    """(ccn, as_of, ...): the aggregates that ``totals`` names for each date, in one pass."""
    by_date = [F.struct(F.lit(d).alias("as_of"), *[value.alias(name) for name, value in totals(d).items()])
               for d in dates]
    wide = events.where(F.col("ccn").isNotNull()).groupBy("ccn").agg(F.array(*by_date).alias("by_date"))
    return wide.select("ccn", F.inline("by_date"))


def risk_panel(tables: dict[str, DataFrame], dates: Sequence[dt.date] = PANEL_DATES,
               months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """One row per roster facility and date: what was known then, and whether a penalty followed.

    Only rows received by the date count towards its features. Penalties dated in the 365 days
    after it make the label, whenever they were received. Facilities without events have zeros;
    those without a scored measure have a null score.
    """
    events, fines, denial, severity, score = risk_features(months)

    def penalty_totals(as_of: dt.date) -> dict[str, Column]:
        known = received_by(as_of) & in_lookback("penalty_date", as_of, months)
        follows = F.col("penalty_date").between(F.lit(as_of + dt.timedelta(days=1)),
                                                F.lit(as_of + dt.timedelta(days=NEXT_YEAR_DAYS)))
        return {events: F.count_if(known), fines: F.sum(F.when(known, F.col("fine_amount"))),
                denial: F.max(F.when(known, F.col("payment_denial"))), LABEL: F.max(follows.cast("int"))}

    def citation_totals(as_of: dt.date) -> dict[str, Column]:
        known = received_by(as_of) & in_lookback("survey_date", as_of, months)
        return {severity: F.sum(F.when(known, F.col("weight"))).cast("double")}

    states = cut_lineage(fac.roster_core(tables["provider_info"]).select("ccn", "state"))
    panel = states.select("ccn", F.explode(F.array(*map(F.lit, dates))).alias("as_of"))
    for part in (totals_at(fac.penalty_events(tables["penalties"]), dates, penalty_totals),
                 totals_at(fac.citation_events(tables["health_citations"]), dates, citation_totals),
                 scores_at(tables, states, dates)):
        panel = panel.join(part, ["ccn", "as_of"], "left")
    panel = panel.fillna(0, [events, fines, denial, severity, LABEL])
    return panel.select("ccn", "as_of", events, fines, F.col(denial).cast("int"), severity, score,
                        F.col(LABEL).cast("int"))


def scores_at(tables: dict[str, DataFrame], states: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """(ccn, as_of, qm_domain_z_us) from the measure rows received by each date."""
    long = cut_lineage(fac.measure_rows(tables["qm_claims"], "claims", "qm_claims", ("received_at",)).unionByName(
        fac.measure_rows(tables["qm_mds"], "mds", "qm_mds", ("received_at",))))
    signs = direction_signs(tables["measure_direction"])
    parts = [fac.peer_zscores(fac.latest_measures(long.where(received_by(d))), states, signs)
             .select("ccn", F.lit(d).alias("as_of"), "qm_domain_z_us") for d in dates]
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.unionByName(part)
    return scores


def risk_scores(panel: DataFrame, now: DataFrame, months: int = fac.LOOKBACK_MONTHS) -> DataFrame:
    """(ccn, risk): the chance of a penalty for each row of ``now``, by a logistic regression.

    Features are scaled as in the training rows of ``panel``; missing ones count as average.
    If all training rows have one label, that label is everyone's risk.
    """
    features = risk_features(months)
    panel = cut_lineage(panel)
    train = standard_scale(panel, features).fillna(0, features)
    rows = standard_scale(now, features, like=panel).fillna(0, features)
    labels = [row[0] for row in panel.select(LABEL).distinct().collect()]
    if len(labels) < 2:
        return rows.select("ccn", F.lit(float(labels[0]) if labels else 0.0).alias("risk"))
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(labelCol=LABEL, regParam=2 * WEIGHT_PENALTY, standardization=False,
                               tol=1e-12, maxIter=1000).fit(vectors.transform(train))
    return model.transform(vectors.transform(rows)).select("ccn", vector_to_array("probability")[1].alias("risk"))
