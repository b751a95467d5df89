"""The accounting close and its named queries.

``close_period_job`` closes the periods present in the credits:

1. booked credits of known periods become ledger entries;
2. entries of credits already sent are
   left out, so a second close exports nothing;
3. the remaining entries are written as the extract
   ``COMMISSIONS_<yyyyMMdd_HHmmss>_CE01.csv`` (a folder of CSV parts with a
   header);
4. only after the extract is written are the entries appended to the sent
   ledger;
5. a run-ledger row records ``SUCCESS``, or ``FAILED`` with the error, which
   is then raised again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerledger.operators import accounting as A
from brokerledger.sources import ledger
from brokerledger.sources.store import TableStore, new_run_dir
from brokerledger.sources.tables import read_table

INTERFACE = "ACCOUNTING"
SENT_LEDGER = "accounting_ledger"
CLOSE_TIME = dt.datetime(2025, 1, 1, 6, 0, 0)


def extract_name(now: dt.datetime, entity: str = "CE01") -> str:
    return f"COMMISSIONS_{now:%Y%m%d_%H%M%S}_{entity}.csv"


def close_period_job(
    credits: DataFrame,
    periods: DataFrame,
    store: TableStore,
    now: dt.datetime,
) -> DataFrame:
    """Close the periods of ``credits``; returns the entries exported by this run."""
    spark = store.spark
    started = dt.datetime.now()
    name = extract_name(now)
    try:
        entries = A.accounting_entries(credits, periods)
        fresh = A.not_yet_sent(entries, store.read(SENT_LEDGER))
        # Fix the set being sent before writing anything: the ledger read above
        # is the table appended to below.
        staged = store.overwrite(f"staged_{now:%Y%m%d%H%M%S}", fresh)
        staged.select(*A.ENTRY_COLUMNS).write.mode("errorifexists").option("header", True).csv(
            store.path(f"exports/{name}")
        )
        store.append(SENT_LEDGER, A.sent_rows(staged, name, now))
        counts = staged.agg(F.count(F.lit(1)).alias("distinct_lines")).withColumn("batch_name", F.lit(name))
        ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "SUCCESS")
        return staged.select(*A.ENTRY_COLUMNS)
    except Exception as exc:
        counts = spark.createDataFrame([(name, 0)], "batch_name string, distinct_lines bigint")
        ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "FAILED", str(exc))
        raise


def _credits(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "commission_credits")


def _periods(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "periods")


def close_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries exported by a first close of every period, in a fresh ledger."""
    store = TableStore(spark, new_run_dir(spark, "close"))
    return close_period_job(_credits(spark, tables_dir), _periods(spark, tables_dir), store, CLOSE_TIME)


def accounting_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's amount minus what earlier periods already sent for its order, movement type and risk.

    Entries of periods that start before an entry's period count as sent.
    The entries are first summed per (key, period), so the running total runs
    over at most one row per period of a key, then joined back on the key
    and period.
    """
    entries = A.accounting_entries(_credits(spark, tables_dir), _periods(spark, tables_dir))
    starts = _periods(spark, tables_dir).groupBy("period_id").agg(F.min("start_date").alias("period_start"))
    e = entries.join(starts, "period_id", "left")
    per = e.groupBy(*A.REPEAT_KEY, "period_start").agg(F.sum("amount").alias("__amt"))
    before = (
        Window.partitionBy(*A.REPEAT_KEY)
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per = per.withColumn("__sent", F.sum("__amt").over(before)).drop("__amt")
    per = per.withColumnsRenamed({k: f"__k_{k}" for k in A.REPEAT_KEY}).withColumnRenamed("period_start", "__ps")
    cond = A.key_condition(e, A.REPEAT_KEY) & e["period_start"].eqNullSafe(F.col("__ps"))
    j = e.join(per, cond, "left")
    sent = F.coalesce(F.col("__sent"), F.lit(0))
    return j.select(
        "credit_id",
        "period_id",
        *A.REPEAT_KEY,
        "amount",
        sent.cast("decimal(18,3)").alias("already_sent"),
        (F.col("amount") - sent).cast("decimal(18,3)").alias("delta_amount"),
    )


def mark_resent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent ledger after a close of every period, with repeated keys marked resent."""
    store = TableStore(spark, new_run_dir(spark, "resent"))
    close_period_job(_credits(spark, tables_dir), _periods(spark, tables_dir), store, CLOSE_TIME)
    return A.mark_resent(store.read(SENT_LEDGER))
