"""Structured Streaming versions of the incremental facility rollups.

Each job reads arriving extract files as a stream, keeps running state per key in Spark's
checkpointed state store, and upserts changed keys into a result table; see
:mod:`.upsert` for the table layout and :mod:`.jobs` for the jobs.
"""

__all__ = []
