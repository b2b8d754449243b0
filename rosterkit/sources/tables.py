"""Reading raw extracts: Parquet tables by name, or headed CSV files loaded as text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.functions.text import CSV_NA_MARKERS, reader_nulls
from rosterkit.operators.headers import snake_case_map

# The monthly facility extracts, by table name.
RAW_TABLES = (
    "provider_info", "penalties", "survey_dates", "survey_summary", "health_citations",
    "vbp_performance", "qm_claims", "qm_mds", "state_averages", "measure_direction",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; columns and filters are pruned at the scan."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whichever file system the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def read_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES,
                optional: bool = True) -> dict[str, DataFrame]:
    """Read several tables; with ``optional``, a missing table is left out of the result.

    A domain whose input is absent is then skipped by the build instead of failing it.
    """
    return {name: read_table(spark, data_dir, name) for name in names
            if not optional or exists(spark, os.path.join(data_dir, f"{name}.parquet"))}


def read_csv_strings(spark: SparkSession, path: str, markers: tuple[str, ...] = CSV_NA_MARKERS,
                     multiline: bool = True) -> DataFrame:
    """Read a headed CSV with every column as text and reader null markers as null.

    Doubled quotes and quoted newlines survive. ``multiline`` reads each file in one
    task; turn it off for large files without embedded newlines so they split.
    """
    df = _csv(spark, path, multiline)
    return df.select([reader_nulls(F.col(f"`{c}`"), markers).alias(c) for c in df.columns])


def _csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    return spark.read.options(header=True, escape='"', multiLine=multiline, inferSchema=False).csv(path)


def read_csv_extract(spark: SparkSession, path: str, columns: dict[str, str] | None = None,
                     multiline: bool = True) -> DataFrame:
    """A CSV extract with the publisher's headers as a table like the Parquet ones.

    Headers become snake case; two that become the same are an error. ``columns`` maps column
    names to headers and wins over a header that would give the same name. ``line_no`` is text
    that sorts by file name and then by place in the file, however the files are split.
    """
    df = _csv(spark, path, multiline)
    chosen = {header: name for name, header in (columns or {}).items()}
    if absent := set(chosen) - set(df.columns):
        raise ValueError(f"{path}: no columns headed {sorted(absent)}")
    names = {header: name for header, name in snake_case_map(df.columns).items()
             if header not in chosen and name not in chosen.values()} | chosen
    place = F.concat_ws(":", "_metadata.file_name", F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0"),
                        F.lpad(F.monotonically_increasing_id().cast("string"), 20, "0"))
    return df.select(place.alias("line_no"), *[reader_nulls(F.col(f"`{header}`"), CSV_NA_MARKERS).alias(name)
                                               for header, name in names.items()])


def read_csv_tables(spark: SparkSession, data_dir: str,
                    columns: dict[str, dict[str, str]] | None = None, multiline: bool = True) -> dict[str, DataFrame]:
    """The extracts present as ``<data_dir>/<name>.csv``; ``columns`` has a mapping by table.

    Without ``multiline``, a large file is read by many tasks, but no value may hold a line break.
    """
    return {name: read_csv_extract(spark, path, (columns or {}).get(name), multiline) for name in RAW_TABLES
            if exists(spark, path := os.path.join(data_dir, f"{name}.csv"))}
