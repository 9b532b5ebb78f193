"""Predefined queries that run the library against a data directory.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The directory contains tables named
``<table>.parquet``. A query that runs a job writes to a new directory under ``spark.checkpoint.dir``
and returns the output read back from there.

Where a query can be expressed in SQL, the sibling module ``<topic>_sql`` holds a DuckDB reference
implementation. The library never runs that SQL; the tests compare the two results.
"""
