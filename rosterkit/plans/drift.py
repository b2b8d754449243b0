"""Month-over-month change of the feature table, to catch a broken extract before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rosterkit.plans.facility import LOOKBACK_MONTHS
from rosterkit.plans.features import feature_columns, impute_numerics, imputed_features
from rosterkit.sources.sinks import cut_lineage


def month_summary(unfilled: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """(feature, missing, median): share of nulls before filling, median of numerics after it."""
    unfilled = cut_lineage(unfilled)
    names = [c for c in feature_columns(months) if c in unfilled.columns and c != "ccn"]
    numerics = [c for c in imputed_features(months) if c in names]
    missing = unfilled.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in names])
    filled = impute_numerics(unfilled.select("ccn", "state", *numerics), numerics)
    medians = filled.agg(*[F.median(c).alias(c) for c in numerics])
    return missing.unpivot([], names, "feature", "missing").join(
        medians.unpivot([], numerics, "feature", "median"), "feature", "left")


def feature_drift(previous: DataFrame, now: DataFrame, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Medians and missing shares of two months' unfilled features, and how they changed."""
    before, after = month_summary(previous, months).alias("p"), month_summary(now, months).alias("n")
    columns = []
    for c in ("median", "missing"):
        old, new = F.col(f"p.{c}"), F.col(f"n.{c}")
        columns += [F.round(value, 6).alias(f"{c}_{name}")
                    for name, value in (("prev", old), ("now", new), ("change", new - old))]
    return before.join(after, "feature", "full").select("feature", *columns)
