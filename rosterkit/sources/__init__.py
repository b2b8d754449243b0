"""Readers of raw extracts and lookup tables, and writers of result tables."""

from rosterkit.sources.tables import (
    read_table,
    read_tables,
    read_csv_strings,
    RAW_TABLES,
)
from rosterkit.sources.lookups import benchmark_table, measure_signs_table
from rosterkit.sources.sinks import write_table, cut_lineage, checkpoint_root, shared_folder

__all__ = [
    "read_table", "read_tables", "read_csv_strings", "RAW_TABLES",
    "benchmark_table", "measure_signs_table",
    "write_table", "cut_lineage", "checkpoint_root",
    "shared_folder",
]
