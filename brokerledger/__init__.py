"""Broker-commission back-office jobs on Spark DataFrames.

The package turns the raw feeds of an insurance broker back office
(fixed-width commission files, receipt movements, credit and surety
portfolio movements, policyholder files, commission credits and the broker
master) into settlements, transactions, ledger exports, vendor records,
reconciliations and per-user report filters.

Layout:

* ``functions`` -- column expressions shared by every job (guarded casts,
  fixed-width slicing, code padding) and the skew-safe numbering and
  size-checked lookup joins.
* ``sources`` -- reading tables and feeds, writing batch-partitioned
  outputs, the run ledger and the delimited/padded file formats.
* ``operators`` -- DataFrame-in, DataFrame-out business steps, one module
  per flow.
* ``plans`` -- the end-to-end jobs and the named queries, each a function of
  ``(spark, tables_dir)``.
* ``streaming`` -- the same flows fed file by file with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
