"""tessera: composable PySpark DataFrame and Structured Streaming jobs.

The package is organised by role:

* ``tessera.sources``   - readers for tables, delimited feeds, JDBC, and sinks.
* ``tessera.functions`` - Column-expression helpers (text, JSON, geo, vectors).
* ``tessera.operators`` - DataFrame -> DataFrame operators (profiling, loading,
  joins, graph, aggregation, telemetry, extraction, retrieval).
* ``tessera.plans``     - named jobs that read a folder of tables and compose
  operators into one result.
* ``tessera.streaming`` - Structured Streaming forms of the message jobs.
"""

__version__ = "0.1.0"
