"""Column expressions: every function takes and returns a ``pyspark.sql.Column``.

All of them are built from Spark's native functions, so they stay inside whole-stage
codegen; the only Python step is Unicode NFKD normalization in :mod:`.text`.
"""

from rosterkit.functions.dates import parse_date, utc_date
from rosterkit.functions.keys import derive_key, raw_identifier
from rosterkit.functions.numbers import parse_number, numeric_parses, rate_per, zscore, clip
from rosterkit.functions.text import (
    clean_text,
    reader_nulls,
    title_case,
    recode,
    nfkd,
    READER_NULL_MARKERS,
    CSV_NA_MARKERS,
    CLEANED_NULL_TOKENS,
)
from rosterkit.functions.codes import (
    valid_state,
    parse_flag,
    severity_letter,
    severity_weight,
    US_STATE_CODES,
)

__all__ = [
    "parse_date", "utc_date",
    "derive_key", "raw_identifier",
    "parse_number", "numeric_parses", "rate_per", "zscore", "clip",
    "clean_text", "reader_nulls", "title_case", "recode", "nfkd",
    "READER_NULL_MARKERS", "CSV_NA_MARKERS", "CLEANED_NULL_TOKENS",
    "valid_state", "parse_flag", "severity_letter", "severity_weight", "US_STATE_CODES",
]
