"""Text cleaning: Unicode normalization, invisible marks, white space, quotes, null tokens."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, functions as F

from rosterkit.functions._cols import ColumnOrName, col, literals

# Whole-field values that a text reader loads as missing (exact, case-sensitive).
READER_NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")

# The complete default missing-value list of common CSV readers (pandas 2), for profiling.
CSV_NA_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Cleaned values that mean "missing" (exact, case-sensitive, so "Unknown" and "NONE" stay).
CLEANED_NULL_TOKENS = ("", " ", "na", "n/a", "null", "none", "unknown", "nan", ".", "-", "--")

ZERO_WIDTH_MARKS = "[\u200b-\u200d\ufeff]"
# Java's \s misses U+001C-U+001F, which Python treats as white space; add them.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# Curly double and single quotes and their straight replacements, position by position.
CURLY_QUOTES = "\u201c\u201d\u2018\u2019"
STRAIGHT_QUOTES = "\"\"''"
# A word starts at a letter that follows a non-letter (marks and digits included).
WORD_START = r"(?<=\P{L})(?=\p{L})"

_NFKD_UDF = None


def _make_nfkd_udf():
    """Build the Arrow-batched NFKD UDF inside a closure so workers need no package import."""

    def nfkd_batch(s: pd.Series) -> pd.Series:
        return s.str.normalize("NFKD")

    return F.pandas_udf(nfkd_batch, "string")


def nfkd(c: ColumnOrName) -> Column:
    """Unicode NFKD: ligatures split (U+FB01 to ``fi``), accents decomposed, not removed.

    Spark has no Unicode normalization function, so this is the one Python step of the
    library; it runs as a vectorized pandas UDF over Arrow batches.
    """
    global _NFKD_UDF
    if _NFKD_UDF is None:
        _NFKD_UDF = _make_nfkd_udf()
    return _NFKD_UDF(col(c))


def reader_nulls(c: ColumnOrName, markers: tuple[str, ...] = READER_NULL_MARKERS) -> Column:
    """Null out whole values equal to a reader missing-value marker."""
    c = col(c)
    return F.when(~c.isin(*literals(tuple(markers))), c)


def clean_text(c: ColumnOrName, normalize: bool = True,
               null_tokens: tuple[str, ...] = CLEANED_NULL_TOKENS, ignore_case: bool = False) -> Column:
    """Canonical free text: NFKD, no zero-width marks, single spaces, trimmed, straight quotes.

    Values that are then empty or a null token (``na``, ``n/a``, ``-`` ...) become null; with
    ``ignore_case`` also ``NONE`` or ``Unknown``. Case is kept.
    """
    c = col(c)
    if normalize:
        c = nfkd(c)
    c = F.regexp_replace(c, ZERO_WIDTH_MARKS, "")
    c = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    c = F.translate(c, CURLY_QUOTES, STRAIGHT_QUOTES)
    return F.when(~(F.lower(c) if ignore_case else c).isin(*literals(tuple(null_tokens))), c)


def title_case(c: ColumnOrName) -> Column:
    """Each run of letters starts upper-case and continues lower-case.

    ``for profit`` gives ``For Profit``, ``for-profit`` gives ``For-Profit`` and
    ``o'neil llc`` gives ``O'Neil Llc`` (``initcap`` alone would give ``For-profit``).
    """
    pieces = F.split(col(c), WORD_START)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)),
                                               F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Exact recode through ``mapping``; unmapped values and nulls pass through."""
    c = col(c)
    if not mapping:
        return c
    out = None
    for src, dst in mapping.items():
        out = (F.when(c == F.lit(src), F.lit(dst)) if out is None
               else out.when(c == F.lit(src), F.lit(dst)))
    return out.otherwise(c)
