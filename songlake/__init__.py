"""songlake: a Spark library that turns a music app's raw feeds into a star schema.

The catalogue of songs and the app's activity log arrive as JSON (plain files,
raw lines or zip archives). The library parses them with declared schemas,
builds the ``songs``, ``artists``, ``users`` and ``time`` dimensions and the
``songplays`` fact, stores them as partitioned Parquet, and offers reports,
sequence analytics, streaming jobs and models over the same data.

Every function works on DataFrames; the caller owns the SparkSession.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas"]
