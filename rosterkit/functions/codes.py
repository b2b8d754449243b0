"""Coded values: state codes, yes/no flags and scope-and-severity letters."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from rosterkit.functions._cols import ColumnOrName, col, literals
from rosterkit.functions.text import clean_text, reader_nulls

# Valid state codes: the 50 states, DC, and the territories PR, GU, VI, AS and MP.
US_STATE_CODES = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DC", "DE", "FL", "GA", "HI", "IA", "ID",
    "IL", "IN", "KS", "KY", "LA", "MA", "MD", "ME", "MI", "MN", "MO", "MS", "MT", "NC",
    "ND", "NE", "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI", "SC", "SD",
    "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV", "WY",
    "PR", "GU", "VI", "AS", "MP",
)

# Spellings of "yes" in a flag column, compared upper-cased and untrimmed.
TRUE_FLAG_VALUES = ("Y", "YES", "TRUE", "1")

# Scope-and-severity letters and their weights: A-C 1, D-F 2, G-I 4, J-L 8.
SEVERITY_WEIGHTS = {
    "A": 1, "B": 1, "C": 1,
    "D": 2, "E": 2, "F": 2,
    "G": 4, "H": 4, "I": 4,
    "J": 8, "K": 8, "L": 8,
}


def valid_state(c: ColumnOrName, normalize: bool = True) -> Column:
    """Cleaned, upper-cased state code, or null when it is not a valid code."""
    s = F.upper(clean_text(c, normalize=normalize))
    return F.when(s.isin(*literals(US_STATE_CODES)), s)


def parse_flag(c: ColumnOrName) -> Column:
    """1 when the upper-cased value is Y, YES, TRUE or 1; 0 otherwise, null included.

    Not trimmed: `` Y`` gives 0.
    """
    return F.when(F.upper(col(c)).isin(*literals(TRUE_FLAG_VALUES)), F.lit(1)).otherwise(F.lit(0))


def severity_letter(c: ColumnOrName) -> Column:
    """First letter A-L of the upper-cased code after reader null markers become null.

    ``d`` gives D, ``Level E`` gives L, ``scope g`` gives C; ``M``, ``-`` and null give null.
    """
    return F.regexp_substr(F.upper(reader_nulls(c)), F.lit("[A-L]"))


def severity_weight(c: ColumnOrName) -> Column:
    """Weight of the code's severity letter; 0 when there is none."""
    letter = severity_letter(c)
    out = None
    for weight in sorted(set(SEVERITY_WEIGHTS.values())):
        letters = [k for k, v in SEVERITY_WEIGHTS.items() if v == weight]
        cond = letter.isin(*literals(tuple(letters)))
        out = F.when(cond, F.lit(weight)) if out is None else out.when(cond, F.lit(weight))
    return out.otherwise(F.lit(0))
