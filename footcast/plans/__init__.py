"""Runnable jobs that read a directory of tables, apply operators and write any required output.

Each module's ``__all__`` lists its jobs, which the CLI exposes under the same names. A job takes a
SparkSession and paths, usually just ``data_dir``, and returns a DataFrame. Jobs that write also
take an ``output_dir``, which defaults to a new scratch directory. Each module has a companion
``*_sql`` module with DuckDB reference queries that the tests use to verify exact results.
"""
