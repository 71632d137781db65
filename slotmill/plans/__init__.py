"""Preconfigured entry points that run each job on a folder of input tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame. Jobs that write output use a new
folder inside ``spark.checkpoint.dir`` and return the data read back from it. Constants ending in ``_SQL`` hold
the equivalent DuckDB queries, used to verify the results independently.
"""
