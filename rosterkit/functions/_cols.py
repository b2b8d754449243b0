"""Small helpers shared by the column expression modules."""

from __future__ import annotations

import functools

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    """Return ``c`` as a Column, treating strings as column names."""
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=None)
def literals(values: tuple) -> tuple[Column, ...]:
    """Literal columns for a fixed value list, built once per process.

    Each literal costs round trips to the JVM; value lists such as null markers and state
    codes appear in many expressions of every job, so they are created only once.
    """
    return tuple(F.lit(v) for v in values)


def sql_string(s: str) -> str:
    """``s`` as a SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted(name: str) -> str:
    """A column name quoted for use inside a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


# Trim of every Unicode white-space character at either end (Spark's trim only removes spaces).
OUTER_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), OUTER_WHITESPACE, "")
