"""Care-facility jobs built from the generic operators.

:mod:`.facility` holds the domain steps over DataFrames, :mod:`.features` the feature table
and model matrix, :mod:`.audits` and :mod:`.reports` the profiling and reporting jobs, and
:mod:`.jobs` one ``(spark, data_dir)`` entry point per job.
"""
