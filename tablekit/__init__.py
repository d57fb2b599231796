"""tablekit: typed warehouse tables and ranking reports built on Spark DataFrames.

The package turns raw delimited extracts (flight movements, an aerodrome registry,
vehicle listings and a US state list) into typed Parquet tables and answers
reporting questions over them.  Everything runs as Spark DataFrame plans:

* ``functions``  -- column-level converters (dates, numbers, name keys).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks
  (filters, lookups, top-k, distributed ranking, sketches, graph iterations).
* ``sources``    -- readers and writers (delimited files, Parquet tables,
  catalog registration, report export, raw landing, JDBC).
* ``plans``      -- the aviation and car-rental pipelines and their reports.
* ``streaming``  -- incremental loads and running aggregates over landed files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
