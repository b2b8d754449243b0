"""Reference SQL (DuckDB dialect) stating what some jobs return, one ``.sql`` file per job.

Each file is named after the job it checks and reads the raw extracts as views named
after their tables. Tests run the SQL over the same Parquet files and compare results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
