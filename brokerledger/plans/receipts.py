"""Named queries of the receipt flow, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P
from brokerledger.operators import portfolio as PF
from brokerledger.operators import products as PR
from brokerledger.operators import receipt_flow as RF
from brokerledger.operators import receipts as R
from brokerledger.plans import portfolio as portfolio_plan
from brokerledger.plans import receipt_job
from brokerledger.sources import feeds
from brokerledger.sources.store import TableStore, new_run_dir, checkpointed
from brokerledger.sources.tables import read_table


def _raw(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_movements")


def _loaded(spark, tables_dir) -> DataFrame:
    return R.new_receipt_rows(R.valid_receipts(_raw(spark, tables_dir)))


def _loaded_once(spark, tables_dir, columns: list[str]) -> DataFrame:
    """``columns`` of the loaded rows, stored for queries that use them several times."""
    return checkpointed(R.new_receipt_rows(R.valid_receipts(_raw(spark, tables_dir)), columns))


def quarantine_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason per receipt row: the first failing rule, NULL when valid. Valid rows and rejects are written apart."""
    tagged = R.quarantine_receipts(_raw(spark, tables_dir))
    store = TableStore(spark, new_run_dir(spark, "receipt-quarantine"))
    valid = store.overwrite("receipts_valid", tagged.filter(F.col("reason").isNull()))
    rejects = store.overwrite("receipt_rejects", tagged.filter(F.col("reason").isNotNull()))
    return valid.unionByName(rejects).select("batch_name", "line_no", "reason")


def new_receipt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows loaded because no earlier file loaded their history key."""
    return _loaded(spark, tables_dir).select("batch_name", "line_no")


def classify_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction kind of every valid receipt row."""
    return R.classify_receipts(R.valid_receipts(_raw(spark, tables_dir))).select(
        "batch_name", "line_no", "kind"
    )


def collapse_receipt_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per receipt movement of the loaded rows, amounts not summed."""
    return R.collapse_receipt_movements(_loaded(spark, tables_dir))


def latest_receipt_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest movement number reached by each receipt, and its situation."""
    return R.latest_receipt_state(_loaded(spark, tables_dir))


def derive_policy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product line, policy and order id of every receipt row."""
    return R.derive_policy_keys(_raw(spark, tables_dir)).select(
        "batch_name", "line_no", "product_line", "policy", "order_id"
    )


def order_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids shared by several bonds inside one file."""
    return R.order_id_collisions(R.valid_receipts(_raw(spark, tables_dir)))


def release_parked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file that releases each parked early collection, if any."""
    return R.release_parked(_loaded_once(spark, tables_dir, R.RELEASE_FIELDS))


def receipt_parking_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collections still parked after the last file, with their age in days."""
    release = R.release_parked(_loaded_once(spark, tables_dir, R.RELEASE_FIELDS))
    return R.parking_age(release, _raw(spark, tables_dir).select("batch_name"))


def distinct_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per feed file before and after removing exact repeats."""
    out = None
    for name in ("commission_lines", "receipt_movements", "credit_movements", "surety_movements"):
        part = feeds.distinct_lines(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def route_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow of every delivered file, from the code in its name."""
    names = [
        read_table(spark, tables_dir, n, ["batch_name"])
        for n in ("commission_lines", "receipt_movements", "credit_movements", "surety_movements", "policyholder_feed")
    ]
    return feeds.route_feeds(names)


# ------------------------------------------------------------ staging and the job


def _flow_inputs(spark, tables_dir):
    """Loaded rows, their release, and the stored portfolio that the transactions look up."""
    loaded = _loaded_once(spark, tables_dir, RF.TRANSACTION_FIELDS)
    return loaded, R.release_parked(loaded), portfolio_plan.stored_portfolio(spark, tables_dir)


def stage_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged order per receipt and file."""
    codes, stored = read_table(spark, tables_dir, "ref_codes"), read_table(spark, tables_dir, "sales_orders")
    return RF.stage_orders(_loaded(spark, tables_dir), codes, stored)


def _transactions(spark, tables_dir):
    """The loaded rows, their transactions and the brokers of these."""
    loaded, released, portfolio = _flow_inputs(spark, tables_dir)
    return loaded, *RF.stage_transactions(RF.classified_movements(loaded, released), portfolio)


def keep_last_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged receipt transactions reduced to the highest sequence per transaction key."""
    _loaded_rows, txns, _assignments = _transactions(spark, tables_dir)
    return RF.keep_last_transaction(txns)


def receipt_batch_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt file: rows loaded, without broker, without policy."""
    loaded, txns, _ = _transactions(spark, tables_dir)
    return RF.batch_status_counts(loaded, txns)


def _job(spark, tables_dir) -> TableStore:
    """The tables that the receipt job leaves over every file."""
    store = TableStore(spark, new_run_dir(spark, "receipts"))
    codes, orders = (read_table(spark, tables_dir, name) for name in ("ref_codes", "sales_orders"))
    held = portfolio_plan.stored_portfolio(spark, tables_dir)
    receipt_job.run_receipt_job(_raw(spark, tables_dir), codes, held, store, dt.datetime(2025, 1, 1, 6, 0, 0), orders)
    return store


def process_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the whole receipt job over every file, with their status and number of brokers."""
    txns = _job(spark, tables_dir).read(receipt_job.TRANSACTIONS)
    return txns.select(
        F.col("source_batch").alias("batch_name"), "line_no", F.col("batch_name").alias("published_batch"), "order_id",
        F.col("event_type").alias("kind"), "product_line", "policy", "year", "bond", "data_date",
        F.col("value").alias("amount"), "currency_code", "brokers", "status",
    )


def _assigned(spark, tables_dir) -> DataFrame:
    store = _job(spark, tables_dir)
    return RF.published_assignments(store.read(receipt_job.TRANSACTIONS), store.read(receipt_job.ASSIGNMENTS))


def receipt_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brokers and shares of every published receipt transaction."""
    return _assigned(spark, tables_dir).select(
        F.col("source_batch").alias("batch_name"), "line_no", "broker_key", "share", "order_id", "published_batch"
    )


def premium_by_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issued and collected premium of every broker by month, product line and currency."""
    return RF.premium_by_broker(_assigned(spark, tables_dir), read_table(spark, tables_dir, "ref_codes"))


def daily_receipts(loaded: DataFrame, portfolio: DataFrame, movements: DataFrame) -> DataFrame:
    """Each day's receipt transactions with the brokers that hold the policy once the day's movement files are applied.

    All days are worked out together: the movements are applied once, with every version of
    every portfolio row kept, and a transaction meets the versions in force on its day.
    """
    history = PF.portfolio_history(portfolio, portfolio_plan.applicable(movements))
    history = checkpointed(history)
    made = RF.classified_movements(loaded, R.release_parked(loaded))
    txns, assignments = RF.stage_transactions(made, history, checkpointed)
    brokers = assignments.select("source_batch", "line_no", "broker_key", "share")
    return RF.keep_last_transaction(txns).join(brokers, ["source_batch", "line_no"], "left").select(
        P.file_date("batch_name").alias("day"), F.col("source_batch").alias("batch_name"), "line_no", "order_id",
        F.col("event_type").alias("kind"), F.col("value").alias("amount"), "broker_key", "share",
        F.when(F.col("status") == RF.PENDING_TXN, RF.SENT_TXN).otherwise(F.col("status")).alias("status"),
    )


def run_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of every day, published to the brokers that the portfolio holds after that day's movement files."""
    feeds_read = [read_table(spark, tables_dir, name) for name in ("credit_movements", "surety_movements", "ref_codes")]
    movements = portfolio_plan.typed_movements(*feeds_read)
    loaded = _loaded_once(spark, tables_dir, RF.TRANSACTION_FIELDS)
    return daily_receipts(loaded, portfolio_plan.stored_portfolio(spark, tables_dir), movements)


def carry_order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table after every receipt file, with the flags of live orders carried over."""
    return RF.carry_order_state(read_table(spark, tables_dir, "sales_orders"), _loaded(spark, tables_dir))


def resolve_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and business unit of every row of the four movement feeds."""
    feeds_read = [
        read_table(spark, tables_dir, name)
        for name in ("receipt_movements", "commission_lines", "credit_movements", "surety_movements")
    ]
    return PR.name_products(PR.movement_products(*feeds_read), read_table(spark, tables_dir, "ref_codes"))
