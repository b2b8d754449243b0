"""Feature preparation: missing flags, imputation, rare levels, encodings, scaling, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from rosterkit.functions.numbers import clip
from rosterkit.operators.quantiles import column_quantiles, group_medians
from rosterkit.operators.stats import level_counts
from rosterkit.sources.sinks import cut_lineage


def missing_flags(df: DataFrame, cols: Sequence[str], suffix: str = "_was_missing") -> DataFrame:
    """Add ``<c><suffix>``: 1 where ``c`` is null, else 0. Run before any imputation."""
    return df.withColumns({f"{c}{suffix}": F.col(c).isNull().cast("int") for c in cols})


def _fill_with(df: DataFrame, values: dict, cast: bool = False) -> DataFrame:
    """Replace nulls of each column by a fitted constant; a None constant leaves the column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def filled(c: str):
        v = values[c]
        if v is None:
            return F.col(c)
        lit = F.lit(v).cast(types[c]) if cast else F.lit(v)
        return F.coalesce(F.col(c), lit)

    return df.select(*[filled(c).alias(c) if c in values else F.col(c) for c in df.columns])


def impute_global_median(df: DataFrame, cols: Sequence[str], exact: bool = True,
                         accuracy: int = 10000) -> DataFrame:
    """Fill nulls with the column median; observed values stay and an all-null column stays null.

    Only one number per column is fetched and applied as a constant, as a fitted imputer does.
    A filled column is double. No task holds a whole column, see ``exact_quantiles``.
    """
    cols = list(cols)
    if not cols:
        return df
    if exact:
        medians = {c: found[0] for c, found in column_quantiles(df, cols).items()}
    else:
        medians = dict(zip(cols, df.agg(*[F.percentile_approx(c, 0.5, accuracy) for c in cols]).first()))
    filled = _fill_with(df, medians)
    return filled.withColumns({c: F.col(c).cast("double") for c in cols})


def impute_group_median(df: DataFrame, cols: Sequence[str], by: str, exact: bool = True,
                        accuracy: int = 10000, bounded_groups: bool = False) -> DataFrame:
    """Fill nulls with their group's median, then what is left with the overall median.

    The overall median is taken over the group-filled column, observed values of rows
    without a group included. Group medians come from one grouped aggregate joined back,
    not from a window, so a group holding a third of the rows is still split across
    tasks. Set ``bounded_groups`` when the group count has a known small bound (such as
    state codes) to broadcast the medians.
    """
    cols = list(cols)
    if not cols:
        return df
    names = [f"__gmed_{c}" for c in cols]
    if exact:
        med = cut_lineage(group_medians(df, cols, by, names))  # both the filling and the overall median use it
    else:
        med = df.where(F.col(by).isNotNull()).groupBy(by).agg(
            *[F.percentile_approx(c, 0.5, accuracy).alias(name) for c, name in zip(cols, names)])
    if bounded_groups:
        med = F.broadcast(med)
    joined = df.join(med, by, "left")
    filled = joined.select(*[F.coalesce(F.col(c), F.col(f"__gmed_{c}")).alias(c) if c in cols else F.col(c)
                             for c in df.columns])
    return impute_global_median(filled, cols, exact, accuracy)


def fill_unknown(df: DataFrame, cols: Sequence[str], label: str = "Unknown") -> DataFrame:
    """Replace nulls in text columns with ``label``."""
    return df.fillna(label, subset=list(cols))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with each column's most frequent value; ties go to the smallest value.

    Levels are counted in one distributed aggregate over all columns; each column's mode is
    then a ``min_by`` over its level counts, so no task ever holds all levels at once. Only
    one value per column reaches the driver, to be applied as a constant.
    """
    cols = list(cols)
    if not cols:
        return df
    counts = level_counts(df, cols)
    modes = (counts.groupBy("column_name")
             .agg(F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode")))
    found = {r["column_name"]: r["mode"] for r in modes.collect()}
    return _fill_with(df, {c: found.get(c) for c in cols}, cast=True)


def bucket_and_encode(df: DataFrame, cols: Sequence[str], min_count: int = 50,
                      other: str = "Other", unknown: str | None = "Unknown",
                      freq_suffix: str | None = "_freq") -> DataFrame:
    """Bucket rare levels, optionally fill nulls, and add frequency encodings, in one count pass.

    For each column: a non-null level held by fewer than ``min_count`` rows becomes
    ``other``; then null becomes ``unknown`` (unless None); ``<c><freq_suffix>`` is the
    number of rows sharing the final value, so all ``other`` rows share one count. Both
    steps derive from one aggregate of level counts (null included); the small mapping
    from raw to final level is joined back with a null-safe key.
    """
    cols = list(cols)
    counts = level_counts(df, cols, keep_null=True)
    final = (F.when(F.col("value").isNull(), F.lit(unknown) if unknown is not None else F.lit(None).cast("string"))
             .when(F.col("n") < min_count, F.lit(other)).otherwise(F.col("value")))
    mapping = counts.withColumn("final", final)
    if freq_suffix:
        w_freq = (mapping.groupBy("column_name", "final").agg(F.sum("n").alias("freq")))
        mapping = mapping.join(w_freq, ["column_name", "final"], "left")
        mapping = mapping.withColumn(
            "freq", F.when(F.col("final").isNull(), F.lit(0)).otherwise(F.col("freq")).cast("long"))
    out = df
    for c in cols:
        m = mapping.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__raw_{c}"), F.col("final").alias(f"__final_{c}"),
            *([F.col("freq").alias(f"__freq_{c}")] if freq_suffix else []))
        out = out.join(m, out[c].eqNullSafe(m[f"__raw_{c}"]), "left")
    select = []
    for c in df.columns:
        select.append(F.col(f"__final_{c}").alias(c) if c in cols else F.col(c))
    if freq_suffix:
        select += [F.coalesce(F.col(f"__freq_{c}"), F.lit(0)).cast("long").alias(f"{c}{freq_suffix}") for c in cols]
    return out.select(*select)


def bucket_rare(df: DataFrame, cols: Sequence[str], min_count: int = 50, other: str = "Other") -> DataFrame:
    """Levels seen in fewer than ``min_count`` rows become ``other``; nulls stay null."""
    return bucket_and_encode(df, cols, min_count, other, unknown=None, freq_suffix=None)


def one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = True) -> DataFrame:
    """Replace each column by 0/1 indicators ``<c>_<level>``, one per sorted level.

    For columns with few levels: all of them are fetched, and each becomes a column.
    With ``drop_first`` the first level in binary order gets no column; a null gives all
    zeros. Spark doesn't tell names apart by case, so of levels that differ only in case
    all but the first get a number at the end (``c_b``, ``c_B_2``).
    """
    cols = list(cols)
    levels: dict[str, list[str]] = {c: [] for c in cols}
    for r in level_counts(df, cols).select("column_name", "value").collect():
        levels[r["column_name"]].append(r["value"])
    kept = [c for c in df.columns if c not in cols]
    taken = {c.lower() for c in kept}
    indicators = []
    for c in cols:
        for v in sorted(levels[c], key=lambda s: s.encode("utf-8"))[1 if drop_first else 0:]:
            name, n = f"{c}_{v}", 1
            while name.lower() in taken:
                name, n = f"{c}_{v}_{n + 1}", n + 1
            taken.add(name.lower())
            indicators.append(F.when(F.col(quoted(c)) == F.lit(v), F.lit(1)).otherwise(F.lit(0)).alias(name))
    return df.select(*[quoted(c) for c in kept], *indicators)


def quoted(name: str) -> str:
    """A column's name as an expression, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def standard_scale(df: DataFrame, cols: Sequence[str], like: DataFrame | None = None) -> DataFrame:
    """Center and divide by the population deviation; a constant column becomes 0, nulls stay.

    With ``like``, the means and deviations are those of that table's columns. Means and deviations come from one aggregate; its single row (two numbers per column)
    is fetched and applied as constants, as a fitted scaler does.
    """
    cols = list(cols)
    if not cols:
        return df
    fitted = (df if like is None else like).agg(*[F.struct(F.avg(quoted(c)), F.when(F.min(quoted(c)) == F.max(quoted(c)), 0.0)
                               .otherwise(F.stddev_pop(quoted(c)))) for c in cols]).first()
    fitted = dict(zip(cols, fitted))

    def scaled(c: str):
        v, (mu, sd) = F.col(quoted(c)), fitted[c]
        if mu is None or sd is None:
            return F.lit(None).cast("double")
        if sd == 0:
            return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        return ((v - F.lit(mu)) / F.lit(sd)).cast("double")

    return df.select(*[scaled(c).alias(c) if c in cols else F.col(quoted(c)) for c in df.columns])


def iqr_bounds(df: DataFrame, c: str, k: float = 1.5) -> tuple[float | None, float | None]:
    """Inclusive interquartile bounds ``[p25 - k*IQR, p75 + k*IQR]`` of one column."""
    q = column_quantiles(df, [c], [0.25, 0.75])[c]
    if q[0] is None:
        return None, None
    iqr = q[1] - q[0]
    return q[0] - k * iqr, q[1] + k * iqr


def iqr_filter(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Keep rows inside each column's interquartile bounds, one column after another.

    Each column's bounds are computed over the rows that survived the previous columns,
    so the order of ``cols`` matters. Bounds are inclusive and a null value drops the row.
    Only two numbers per column reach the driver.
    """
    out = df
    for c in cols:
        lo, hi = iqr_bounds(out, c, k)
        if lo is None:
            out = out.where(F.lit(False))
        else:
            out = out.where(F.col(c).between(F.lit(lo), F.lit(hi)))
    return out


def center_by_group(df: DataFrame, cols: Sequence[str], by: str, bounded_groups: bool = False) -> DataFrame:
    """Each value minus its group's median; null when the value or the group is null."""
    cols = list(cols)
    med = group_medians(df, cols, by, [f"__gmed_{c}" for c in cols])
    if bounded_groups:
        med = F.broadcast(med)
    joined = df.join(med, by, "left")
    return joined.select(*[(F.col(c) - F.col(f"__gmed_{c}")).alias(c) if c in cols else F.col(c)
                           for c in df.columns])


def group_folds(df: DataFrame, by: str, k: int = 5, unknown: str = "Unknown",
                fold_name: str = "fold") -> DataFrame:
    """Assign cross-validation folds so that all rows of a group share one fold.

    Groups (null becomes ``unknown``) are ranked in ascending binary order from 0 and
    ``fold = rank mod k``. The ranking window runs over distinct groups, not over rows.
    """
    g = F.coalesce(F.col(by), F.lit(unknown))
    keyed = df.withColumn(by, g)
    groups = keyed.select(by).distinct()
    ranked = groups.withColumn(fold_name, ((F.dense_rank().over(Window.orderBy(by)) - 1) % k).cast("int"))
    return keyed.join(ranked, by, "left").select(*df.columns, fold_name)
