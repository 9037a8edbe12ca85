"""End-to-end jobs over a folder of delivered tables.

Each job takes ``(spark, tables_dir)`` (plus keyword parameters), reads the
tables it needs with ``spark.read.parquet`` and returns a DataFrame. Jobs that
keep tables write them under the session's store root (see
``driveline.session``). Some modules also hold the DuckDB SQL that states what
a job returns, used by the test suite as an independent check.
"""
