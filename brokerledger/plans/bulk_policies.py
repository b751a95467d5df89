"""Bulk policy load: validate a file of 13 required fields and append unseen rows to history.

Every field is required; the expiry, creation and contract dates may hold
only digits, ``-`` and ``/``. Rejected rows go to the rejects table with the
first failing rule as the reason; valid rows not already in the history on
all 13 fields (a NULL never matches) are appended with load user, time and
status. Repeated rows inside one file are all kept. Rerunning a file
replaces its rows in both tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.operators import policyholders as PH
from brokerledger.sources.store import TableStore, batch_names, with_load_columns

HISTORY = "bulk_policy_history"
REJECTS = "bulk_policy_rejects"


def load_bulk_policies(raw: DataFrame, store: TableStore, now: dt.datetime, user: str) -> DataFrame:
    """Load the bulk files in ``raw`` (``batch_name``, ``line_no`` and the 13 fields); returns the history."""
    batches = batch_names(raw)
    tagged = PH.quarantine_bulk_policies(raw).checkpoint(eager=True)
    rejects = tagged.filter(F.col("reason").isNotNull()).withColumn("rejected_at", F.lit(now).cast("timestamp"))
    store.replace_batches(REJECTS, rejects, batches)
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    history = store.read(HISTORY)
    if history is not None:
        history = history.filter(~F.col("batch_name").isin(*batches))
    new = PH.new_bulk_rows(valid, history)
    store.replace_batches(HISTORY, with_load_columns(new, user, now), batches)
    return store.read(HISTORY)
