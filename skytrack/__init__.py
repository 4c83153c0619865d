"""skytrack: position telemetry analytics on Apache Spark.

Ingest timestamped position fixes from a message log or a polled API, store
each fix once in a date-partitioned positions table, and answer track,
geography and feed-health questions over one object or a whole fleet.

Layout:

* ``functions``  -- Column -> Column expressions (keys, time, geometry, labels, JSON).
* ``operators``  -- DataFrame -> DataFrame building blocks that compose with
  ``DataFrame.transform``.
* ``sources``    -- readers and writers: tables, the message log, JDBC, the
  positions store.
* ``plans``      -- whole jobs of the form ``job(spark, tables_dir)`` that read
  a folder of tables and return a lazy DataFrame.
* ``streaming``  -- Structured Streaming ingest and live views.
"""

__version__ = "0.1.0"
