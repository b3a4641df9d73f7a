"""Predefined queries over a data directory that contains one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame with monetary columns as doubles.
Queries that write output use a new directory under ``spark.checkpoint.dir``. Queries expressible
in SQL have a DuckDB reference implementation in ``sql/<query>.sql``, and the tests compare the two.
"""
