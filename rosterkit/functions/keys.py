"""Entity keys: six-digit facility identifiers that keep their leading zeros."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from rosterkit.functions._cols import ColumnOrName, col, strip

KEY_WIDTH = 6


def derive_key(c: ColumnOrName, width: int = KEY_WIDTH) -> Column:
    """First run of ASCII digits, cut to its last ``width`` digits or left-padded with zeros.

    ``15009.0`` gives ``015009``, ``12345678`` gives ``345678``, ``14E247`` gives ``000014``;
    a value without digits, or null, gives null. ``right`` runs before ``lpad`` because
    ``lpad`` alone would keep the *first* characters of a long run.
    """
    digits = F.regexp_substr(col(c), F.lit("[0-9]+"))
    return F.lpad(F.right(digits, F.lit(width)), width, "0")


def raw_identifier(c: ColumnOrName) -> Column:
    """The spelling-insensitive identity of a raw key, used to spot key collisions.

    Trimmed, a leading ``CCN `` and a trailing ``.0`` removed, upper-cased, leading zeros
    stripped: ``015009``, `` 15009 ``, ``15009.0`` and ``CCN 015009`` all give ``15009``,
    while ``10015009`` stays distinct although it derives the same key.
    """
    s = strip(c)
    s = F.regexp_replace(s, r"^CCN ", "")
    s = F.regexp_replace(s, r"\.0$", "")
    s = F.upper(s)
    return F.regexp_replace(s, r"^0+", "")
