"""Group statistics, quantiles, correlations and least-squares fits, all as aggregates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.functions._cols import col


def group_stats(df: DataFrame, keys: Sequence[str], value: str,
                names: tuple[str, str, str] = ("n", "mean", "std")) -> DataFrame:
    """Per group: count of non-null values, mean and sample deviation (null below 2 values).

    The deviation of equal values is exactly 0, whatever rounding makes of their variance.
    """
    n, mean, std = names
    return df.groupBy(*keys).agg(
        F.count(value).alias(n),
        F.avg(value).alias(mean),
        F.when(F.count(value) >= 2, F.when(F.min(value) == F.max(value), 0.0)
               .otherwise(F.stddev_samp(value))).alias(std),
    )


def mean_of_present(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key, the unweighted mean of each column's non-null values (null if none)."""
    return df.groupBy(key).agg(*[F.avg(c).alias(c) for c in cols])


def level_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = False) -> DataFrame:
    """Rows per level of several columns in one aggregate: ``(column_name, value, n)``."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols
    ])).alias("_lv")).select("_lv.*")
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _moments(x: str, y: str, k: int) -> list[Column]:
    """Co-moments of two columns over rows where both exist, and whether both vary there."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    vary = [F.min(F.when(both, F.col(c))) < F.max(F.when(both, F.col(c))) for c in (x, y)]
    return [F.regr_sxy(y, x).alias(f"sxy{k}"), F.regr_sxx(y, x).alias(f"sxx{k}"),
            F.regr_syy(y, x).alias(f"syy{k}"), (vary[0] & vary[1]).alias(f"vary{k}")]


def _corr(k: int) -> Column:
    """The correlation from moments ``k``; null unless both columns vary."""
    return F.when(F.col(f"vary{k}"), F.col(f"sxy{k}") / F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}")))


def pair_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``, each over rows where both exist.

    One aggregate pass computes co-moments for the k(k+1)/2 unordered pairs; the result
    ``(col_a, col_b, corr)`` has k*k rows. Null when fewer than two rows or a zero variance.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += _moments(a, b, k)
    moments = df.agg(*aggs)
    rows = []
    for k, (a, b) in enumerate(pairs):
        r = _corr(k)
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.cast("double").alias("corr")))
    return moments.select(F.inline(F.array(*rows)))


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Each column's correlation with ``target``, ranked from the strongest positive.

    ``rank`` is 1 for the largest correlation, nulls last, and ties share the smaller rank.
    The ranking window runs over one row per feature, never over entity rows.
    """
    aggs = []
    for k, c in enumerate(cols):
        aggs += _moments(c, target, k)
    moments = df.agg(*aggs)
    rows = []
    for k, c in enumerate(cols):
        r = _corr(k)
        if c == target:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(c).alias("feature"), r.cast("double").alias("corr")))
    out = moments.select(F.inline(F.array(*rows)))
    w = Window.orderBy(F.col("corr").desc_nulls_last())
    return out.withColumn("rank", F.rank().over(w).cast("int"))


def _design(features: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def normal_equation_sums(df: DataFrame, target: str, features: Sequence[str],
                         group: str | None = None) -> DataFrame:
    """Sufficient statistics of a least-squares fit: n, X'X and X'y (intercept included).

    One aggregate pass whose result has (p+1)(p+2)/2 + p + 2 numbers per group, so the
    fit itself needs only this small table, whatever the row count.
    """
    x = _design(features)
    y = F.col(target).cast("double")
    p = len(x)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(x[i] * x[j]).alias(f"xtx_{i}_{j}"))
    for i in range(p):
        aggs.append(F.sum(x[i] * y).alias(f"xty_{i}"))
    return (df.groupBy(group) if group else df.groupBy()).agg(*aggs)


def solve_normal_equations(row: dict, p: int) -> np.ndarray:
    """Coefficients from one row of :func:`normal_equation_sums` (minimum-norm if singular)."""
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xtx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xty_{i}"] or 0.0 for i in range(p)])
    try:
        return np.linalg.solve(xtx, xty)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def ols_fit(df: DataFrame, target: str, features: Sequence[str]) -> tuple[list[float], int]:
    """Ordinary least squares with intercept over rows where target and features all exist.

    Returns ``([intercept, *coefficients], rows)``.
    """
    complete = df.where(F.col(target).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    row = normal_equation_sums(complete, target, features).first().asDict()
    p = len(features) + 1
    if not row["n"]:
        return [None] * p, 0
    return [float(b) for b in solve_normal_equations(row, p)], int(row["n"])
