"""tessera: batch analytics on Spark DataFrames.

The package turns raw retail, text, basketball and salary tables into reports
with plain DataFrame operators:

* ``sources``    readers and writers (Parquet, CSV, text, workbooks)
* ``functions``  column expressions (date parsing, tokens, efficiency)
* ``operators``  DataFrame-to-DataFrame steps (aggregates, top N, profiles,
                 term frequency, keyed upserts on a versioned table)
* ``plans``      whole jobs over named tables (ingest, reports, rankings, loads)
* ``streaming``  Structured Streaming forms of the incremental jobs

Every operator is lazy and returns a DataFrame; only sinks and loads run jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "workspace"]
