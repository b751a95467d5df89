"""Run ledger: one audit row per (file, attempt).

Each time a job processes a file it records the attempt number (previous
highest attempt of that file plus one), the number of distinct lines, start
and end times, the outcome (``SUCCESS`` or ``FAILED``) and the error text cut
to 1000 characters. The ledger is append-only; its current view is the
highest attempt per file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerledger.sources.store import TableStore

LEDGER_TABLE = "run_ledger"
ERROR_WIDTH = 1000

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("interface", T.StringType()),
        T.StructField("batch_name", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("distinct_lines", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def attempt_rows(
    spark: SparkSession,
    previous: DataFrame | None,
    interface: str,
    line_counts: DataFrame,
    started_at: dt.datetime,
    finished_at: dt.datetime,
    status: str,
    error: str | None = None,
) -> DataFrame:
    """Ledger rows for one run over the batches in ``line_counts``.

    ``line_counts`` holds ``batch_name, distinct_lines``; ``previous`` is the
    ledger so far (or None).
    """
    if previous is not None:
        last = (
            previous.filter(F.col("interface") == interface)
            .groupBy("batch_name")
            .agg(F.max("attempt").alias("__prev"))
        )
        rows = line_counts.join(last, "batch_name", "left")
    else:
        rows = line_counts.withColumn("__prev", F.lit(None).cast("bigint"))
    return rows.select(
        F.lit(interface).alias("interface"),
        "batch_name",
        (F.coalesce(F.col("__prev"), F.lit(0)) + 1).cast("bigint").alias("attempt"),
        F.col("distinct_lines").cast("bigint"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        F.lit(status).alias("status"),
        F.substring(F.lit(error).cast("string"), 1, ERROR_WIDTH).alias("error"),
    )


def record(
    store: TableStore,
    interface: str,
    line_counts: DataFrame,
    started_at: dt.datetime,
    finished_at: dt.datetime,
    status: str,
    error: str | None = None,
) -> None:
    previous = store.read(LEDGER_TABLE)
    rows = attempt_rows(
        store.spark, previous, interface, line_counts, started_at, finished_at, status, error
    )
    # Materialise before appending: the rows are computed from the table being appended to.
    rows = store.spark.createDataFrame(rows.collect(), LEDGER_SCHEMA) if previous is not None else rows
    store.append(LEDGER_TABLE, rows)


def current_view(ledger: DataFrame) -> DataFrame:
    """Highest attempt per (interface, file)."""
    w = Window.partitionBy("interface", "batch_name").orderBy(F.col("attempt").desc())
    return ledger.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r")
