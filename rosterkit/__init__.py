"""rosterkit: turn dirty multi-source facility extracts into one clean feature row per entity.

The library is a set of plain Spark functions:

* ``rosterkit.functions`` -- ``Column -> Column`` expressions (keys, numbers, dates, text, codes).
* ``rosterkit.sources`` -- readers of raw extracts and lookup tables, and table sinks.
* ``rosterkit.operators`` -- generic ``DataFrame -> DataFrame`` operators (dedup, rollups,
  group statistics, imputation, encoding, scaling, quality checks, models).
* ``rosterkit.plans`` -- the care-facility jobs built from those operators, and the
  ``(spark, data_dir)`` job entry points.
* ``rosterkit.streaming`` -- Structured Streaming versions of the incremental rollups.
"""

__version__ = "0.1.0"
