"""End-to-end jobs that run on a directory of call service tables.

Each job is a function `(spark, data_dir, **options) -> DataFrame`. Jobs with an exactly defined
result have a DuckDB query of the same name alongside them as a simple reference implementation.
"""
