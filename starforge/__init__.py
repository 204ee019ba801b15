"""starforge: DataFrame operators for building and checking star schemas on Spark.

Subpackages:

- ``functions``: column expressions (casts, day offsets, calendar parts, text clean-up).
- ``operators``: generic DataFrame-to-DataFrame steps (validation, deduplication, keys,
  lookups, aggregation, quality checks, graph components).
- ``sources``: readers and writers (Parquet, CSV, JDBC, catalog tables).
- ``plans``: the visitor-arrivals warehouse built from those pieces: lookups, dimensions,
  fact, reports, analytics and the publish/refresh jobs.
- ``streaming``: Structured Streaming versions of the arrivals ingest.
"""

__version__ = "0.1.0"
