"""Numeric parsing and arithmetic that never raises under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from rosterkit.functions._cols import ColumnOrName, col, strip

# A plain signed decimal with an optional exponent: 12, -3.5, .5, 1.2e3.
# Spark's cast would also accept 12d, 0x1p3, nan and inf, which must stay null.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _numeric_text(c: ColumnOrName) -> Column:
    return strip(F.regexp_replace(col(c), r"[,$%]", ""))


def numeric_parses(c: ColumnOrName) -> Column:
    """True when the value, without commas, ``$`` and ``%``, is a plain decimal."""
    return _numeric_text(c).rlike(PLAIN_DECIMAL)


def parse_number(c: ColumnOrName) -> Column:
    """Parse money, counts and percentages as double; anything else becomes null.

    ``$1,234.50`` gives 1234.5, ``12%`` gives 12 (not 0.12), ``1e3`` gives 1000;
    ``(5)``, ``12d``, ``nan``, null markers and numbers beyond a double's range give null.
    """
    s = _numeric_text(c)
    value = s.try_cast("double")
    return F.when(s.rlike(PLAIN_DECIMAL) & (F.abs(value) < float("inf")), value)


def rate_per(num: ColumnOrName, den: ColumnOrName, per: float = 100.0) -> Column:
    """``num / den * per``; null when the denominator is 0 or null."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den))) * F.lit(per)


def zscore(value: ColumnOrName, mean: ColumnOrName, std: ColumnOrName) -> Column:
    """``(value - mean) / std``; null when any input is null or the deviation is 0."""
    s = col(std)
    return F.try_divide(col(value) - col(mean), F.when(s != 0, s))


def clip(c: ColumnOrName, lo: float | None, hi: float | None) -> Column:
    """Clamp into ``[lo, hi]``; null stays null (``greatest``/``least`` would skip nulls)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return out.cast("double")
