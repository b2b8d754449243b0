"""Small lookup tables: published benchmarks and measure directions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rosterkit.functions.numbers import parse_number

BENCHMARK_STATS = ("state_mean", "state_std", "us_mean", "us_std")


def benchmark_table(state_averages: DataFrame, check_unique: bool = True) -> DataFrame:
    """Typed published averages keyed by (state, measure_id), values parsed as numbers.

    ``state`` and ``measure_id`` pass through untouched. A repeated key would silently
    multiply the rows it is joined to, so it raises instead.
    """
    out = state_averages.select(
        "state", "measure_id", *[parse_number(c).alias(c) for c in BENCHMARK_STATS])
    if check_unique:
        dup = (out.groupBy("state", "measure_id").count().where("count > 1").limit(1).collect())
        if dup:
            r = dup[0]
            raise ValueError(f"benchmarks repeat the key (state={r['state']!r}, measure_id={r['measure_id']!r})")
    return out


def direction_signs(direction: DataFrame) -> DataFrame:
    """(measure_id, sign) of the listed measures; an unlisted one counts as higher is better."""
    lower = F.max(F.col("direction") == "lower_is_better")
    return (direction.where(F.col("measure_id").isNotNull()).groupBy("measure_id")
            .agg(F.when(lower, F.lit(-1)).otherwise(F.lit(1)).alias("sign")))


def measure_signs_table(measures: DataFrame, direction: DataFrame | None) -> DataFrame:
    """One row per distinct reported measure with ``sign`` -1 if lower is better, else 1.

    ``measures`` needs a ``measure_id`` column; measures only the direction table lists
    are left out.
    """
    ids = measures.select("measure_id").where(F.col("measure_id").isNotNull()).distinct()
    if direction is None:
        return ids.withColumn("sign", F.lit(1))
    lower = (direction.where(F.col("direction") == "lower_is_better")
             .select("measure_id").distinct().withColumn("_lower", F.lit(True)))
    return (ids.join(lower, "measure_id", "left")
            .select("measure_id", F.when(F.col("_lower"), F.lit(-1)).otherwise(F.lit(1)).alias("sign")))
