"""eventledger: turn broker message logs into trustworthy, queryable event tables with Spark.

The package is organised by what each part does:

* ``sources``   -- declared-schema readers for message logs and stored tables (batch and stream).
* ``functions`` -- Column-level building blocks (subject patterns, header lookup, strict JSON, hashing).
* ``operators`` -- lazy ``DataFrame -> DataFrame`` stages: normalization, gates, protection, routing,
  keyed merges, audit walks, reports and orderings.
* ``sinks``     -- record projections and idempotent writers for tables, files, objects and remote services.
* ``streaming`` -- Structured Streaming drivers of the same stages (ingest, de-duplication, windows).
* ``plans``     -- ready-made jobs that read the standard tables under one folder and return a DataFrame.
"""

__version__ = "0.1.0"
