"""Date parsing without format guessing: each row tries a fixed list of layouts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, functions as F

from rosterkit.functions._cols import ColumnOrName, col

# Layouts the extracts use, tried in this order; a value must match one whole layout.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy", "yyyyMMdd")

MICROS_PER_DAY = 86_400_000_000


NUMERIC_FIELDS = set("yMdHms")


def layout_shape(fmt: str) -> str | None:
    """A regular expression every text the numeric layout ``fmt`` can parse matches.

    Runs of field letters become runs of digits (a year may carry a sign), other
    characters stand for themselves. Layouts with text fields (month names, AM/PM) give
    None. The shape is a necessary condition only: ``2024-02-30`` has the shape of
    ``yyyy-MM-dd`` and still fails to parse.
    """
    parts, prev_digits = [], False
    for run in re.finditer(r"(.)\1*", fmt):
        ch = run.group(1)
        if ch.isalpha():
            if ch not in NUMERIC_FIELDS or (ch == "M" and len(run.group(0)) > 2):
                return None
            if not prev_digits:
                parts.append("[+-]?[0-9]+" if ch == "y" else "[0-9]+")
            prev_digits = True
        else:
            parts.append(re.escape(run.group(0)))
            prev_digits = False
    return "^" + "".join(parts) + "$"


def parse_date(c: ColumnOrName, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse text as a date with the first layout that fits; impossible dates give null.

    ``1/5/2024`` and ``20240105`` give 2024-01-05; ``2024-02-30``, ``31/12/2024`` and
    ``TBD`` give null. A layout's parser only runs on values of its shape, so a row in
    the last layout does not pay for failed attempts at the others (a failed parse is
    far slower than a pattern test).
    """
    c = col(c)
    parsed = []
    for f in formats:
        attempt = F.try_to_timestamp(c, F.lit(f))
        shape = layout_shape(f)
        parsed.append(attempt if shape is None else F.when(c.rlike(shape), attempt))
    return F.to_date(F.coalesce(*parsed))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
