"""Policyholder files merged into the policyholder table.

The job applies every policyholder file at once (see
:mod:`brokerledger.operators.policyholders`) and writes:

* ``policyholder_rejects`` -- rows of a policy repeated inside one file, with
  the reason, per file;
* ``policyholder_history`` -- every insert and overwrite with the file that
  made it, per file;
* ``policyholder_merge_stats`` -- inserted, changed and rejected counts per
  file;
* ``policyholders`` -- the resulting table, one row per policy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.operators import policyholders as PH
from brokerledger.sources import ledger
from brokerledger.sources.store import TableStore, batch_names

INTERFACE = "POLTOM"


def run_policyholder_job(feed: DataFrame, store: TableStore, user: str = "brokerledger") -> DataFrame:
    started = dt.datetime.now()
    batches = batch_names(feed)
    counts = feed.groupBy("batch_name").agg(F.count(F.lit(1)).alias("distinct_lines"))
    try:
        tagged = PH.classify_policyholder_rows(feed)
        store.replace_batches("policyholder_tagged", tagged, batches)
        tagged = store.read("policyholder_tagged")
        store.replace_batches("policyholder_rejects", PH.merge_rejects(tagged), batches)
        history = tagged.filter("applied").select(
            *feed.columns,
            F.when(F.col("inserted"), F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action"),
            F.lit(user).alias("load_user"),
            F.lit(started).cast("timestamp").alias("loaded_at"),
        )
        store.replace_batches("policyholder_history", history, batches)
        store.replace_batches("policyholder_merge_stats", PH.merge_stats(tagged), batches)
        state = store.overwrite("policyholders", PH.merged_policyholders(tagged))
    except Exception as exc:
        ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "FAILED", repr(exc))
        raise
    ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "SUCCESS")
    return state
