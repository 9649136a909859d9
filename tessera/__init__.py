"""tessera: analytics jobs written as Spark DataFrame, SQL and Structured Streaming code.

Subpackages:

* ``sources``   -- table loading, file scans and sinks (CSV, JSON, text, Parquet, JDBC).
* ``functions`` -- reusable column expressions (time parsing, hashing, vector maths, text codes).
* ``operators`` -- DataFrame-to-DataFrame building blocks (profiling, features, models, similarity,
  retrieval, slowly changing dimensions).
* ``plans``     -- whole jobs over named tables; every job takes ``(spark, folder)`` and returns a DataFrame.
* ``streaming`` -- file-stream ingest, stateful windowed counts and exactly-once sinks.
"""

__version__ = "0.1.0"
