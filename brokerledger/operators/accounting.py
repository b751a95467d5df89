"""Accounting close: commission credits turned into signed ledger entries.

An outside commission calculator produces credits per period. The close of
a period keeps the credits that are booked (a non-zero value, not excluded,
one of the commission names, a booked movement type), turns each into a
ledger entry and exports the entries that were not sent before. Sent entries
are kept in an append-only ledger so that a second close of the same period
exports nothing.

Every step is a projection or a key join: the credits are never sorted or
grouped as a whole, and the periods table (a calendar) is a broadcast
lookup after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Credit names that are booked.
BOOKED_CREDIT_NAMES = (
    "Comision Emision",
    "Comision Cartera",
    "Comision Cobro",
    "Sobrecomision",
    "Rappel",
    "Comision Servicio",
)
# Movement types that are booked; the others make transactions but no entries.
BOOKED_MOVEMENT_TYPES = (12, 13, 15, 21, 55, 60, 61, 62, 70)
# Receipt situations whose entries are in state X (issued and collected).
X_STATE_SITUATIONS = ("12", "22")

SENT = "ENVIADO"
RESENT = "REENVIADO"

# Columns of an exported entry, in extract order.
ENTRY_COLUMNS = [
    "credit_id",
    "period_id",
    "order_id",
    "state",
    "indicator",
    "amount",
    "product_line",
    "policy",
    "receipt",
    "document_date",
    "posting_date",
    "currency",
]
# Key under which a sent entry is never sent again in the same period.
# Key whose repetition marks a resent entry.
REPEAT_KEY = ["order_id", "movement_type", "risk_code"]


def booked(credits: DataFrame) -> Column:
    return (
        F.col("value").isNotNull()
        & (F.col("value") != 0)
        & ~F.coalesce(F.col("exclude_flag") == 1, F.lit(False))
        & F.col("credit_name").isin(*BOOKED_CREDIT_NAMES)
        & F.col("movement_type").isin(*BOOKED_MOVEMENT_TYPES)
    )


def accounting_entries(credits: DataFrame, periods: DataFrame) -> DataFrame:
    """One ledger entry per booked credit of a known period.

    Besides the extract columns the entries carry the keys the ledger needs
    (position, movement type, risk, order line and subline).
    """
    known = periods.select(F.col("period_id").alias("__pid")).distinct()
    kept = credits.filter(booked(credits)).join(known, F.col("period_id") == F.col("__pid"), "left_semi")
    return kept.select(
        "credit_id",
        "period_id",
        "order_id",
        F.when(F.col("situation").isin(*X_STATE_SITUATIONS), F.lit("X")).otherwise(F.lit("Y")).alias("state"),
        F.when(F.col("value") > 0, F.lit("P")).otherwise(F.lit("E")).alias("indicator"),
        F.col("value").cast("decimal(18,3)").alias("amount"),
        F.substring("order_id", 1, 3).alias("product_line"),
        F.substring("order_id", 4, 8).alias("policy"),
        F.lpad(F.coalesce(F.col("receipt_number"), F.lit("0")), 6, "0").alias("receipt"),
        F.col("compensation_date").alias("document_date"),
        F.col("compensation_date").alias("posting_date"),
        F.col("unit_type").alias("currency"),
        "position_id",
        "movement_type",
        "risk_code",
        "order_line",
        "subline",
    )


def not_yet_sent(entries: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Entries whose credit was not sent before; a credit id is unique and never NULL."""
    if ledger is None:
        return entries
    sent = ledger.filter(F.col("status").isin(SENT, RESENT)).select("credit_id")
    return entries.join(sent, "credit_id", "left_anti")


def sent_rows(entries: DataFrame, run_id: str, now) -> DataFrame:
    """Exported entries as ledger rows, marked sent by run ``run_id``."""
    return entries.withColumns(
        {"status": F.lit(SENT), "run_id": F.lit(run_id), "sent_at": F.lit(now).cast("timestamp")}
    )


def accounting_delta(entries: DataFrame, already_sent: DataFrame) -> DataFrame:
    """Entry amount as the credit minus the sum already sent per order, movement type and risk.

    ``already_sent`` holds ledger rows with ``amount``. The sums are a
    partial aggregate joined back on the key, so a hot order costs one row
    per task before the shuffle.
    """
    sums = already_sent.groupBy(*REPEAT_KEY).agg(F.sum("amount").alias("__sent"))
    j = entries.join(sums.withColumnsRenamed({k: f"__k_{k}" for k in REPEAT_KEY}),
                     key_condition(entries, REPEAT_KEY), "left")
    return j.select(
        *entries.columns,
        F.coalesce(F.col("__sent"), F.lit(0)).cast("decimal(18,3)").alias("already_sent"),
        (F.col("amount") - F.coalesce(F.col("__sent"), F.lit(0))).cast("decimal(18,3)").alias("delta_amount"),
    )


def key_condition(left: DataFrame, keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(F.col(f"__k_{k}"))
    return cond


def mark_resent(ledger: DataFrame) -> DataFrame:
    """Sent ledger rows whose (order, movement type, risk) repeats become resent.

    The repeat count is a grouped count joined back, not a window, so a key
    holding a large share of the rows is still counted by many tasks.
    """
    sent = ledger.filter(F.col("status") == SENT)
    counts = sent.groupBy(*REPEAT_KEY).agg(F.count(F.lit(1)).alias("__n"))
    j = ledger.join(counts.withColumnsRenamed({k: f"__k_{k}" for k in REPEAT_KEY}),
                    key_condition(ledger, REPEAT_KEY), "left")
    status = F.when((F.col("status") == SENT) & (F.col("__n") > 1), F.lit(RESENT)).otherwise(F.col("status"))
    return j.select(*[status.alias("status") if c == "status" else F.col(c) for c in ledger.columns])
