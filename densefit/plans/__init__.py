"""Predefined queries over a directory containing the tables in :mod:`densefit.sources.tables`.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any saved output is written to ``output_path``,
which defaults to a new directory under ``spark.checkpoint.dir``. Queries that resume, upsert or stream continue
from the state stored at that path. If a query has a ``.sql`` file of the same name next to it, that file is the
equivalent DuckDB query, and the tests check that both return the same result.
"""
