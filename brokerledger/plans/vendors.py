"""Named queries of the vendor flow, each a function of ``(spark, tables_dir)``.

The broker master is versioned. Its live rows are the brokers to pay; each
live row is one of three cases for the finance system:

* ``subcode`` -- a broker sub-code other than ``0000`` (an extra sub-code of
  an existing broker), filed under one fixed business unit;
* ``changed`` -- a broker whose code and sub-code also have removed versions,
  so its data changed since it was first sent;
* ``new`` -- any other live broker.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators import vendors as V
from brokerledger.sources.store import new_run_dir
from brokerledger.sources.tables import read_table

DEFAULT_SENDER = "BRKLDG"
FILE_TIME = dt.datetime(2024, 12, 31, 23, 0, 0)


def _brokers(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "brokers")


def _settings(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "finance_settings")


def _ref(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "ref_codes")


def broker_cases(brokers: DataFrame) -> DataFrame:
    """Live brokers with their case: ``new``, ``changed`` or ``subcode``."""
    removed = (
        brokers.filter(~V.live_flag())
        .select(F.col("broker_code").alias("__c"), F.col("sub_code").alias("__s"))
        .distinct()
    )
    live = V.live(brokers)
    j = live.join(removed, (live["broker_code"] == removed["__c"]) & (live["sub_code"] == removed["__s"]), "left")
    case = (
        F.when(F.col("sub_code") != "0000", F.lit("subcode"))
        .when(F.col("__c").isNotNull(), F.lit("changed"))
        .otherwise(F.lit("new"))
    )
    return j.withColumn("case", case).drop("__c", "__s")


def records_for_cases(brokers: DataFrame, settings: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Vendor records of every live broker, built in the mode of its case."""
    return V.vendor_records(broker_cases(brokers), settings, ref_codes, mode=None)


def expand_vendor_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor candidates: live broker x finance setting of its unit and channel."""
    cand = V.expand_vendor_entities(_brokers(spark, tables_dir), _settings(spark, tables_dir))
    return cand.select("broker_id", "setting_id", "entity", "ledger_account", "treasury_group")


def classify_account_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account group of every vendor candidate."""
    b = _brokers(spark, tables_dir)
    cand = V.expand_vendor_entities(b, _settings(spark, tables_dir))
    return V.classify_account_group(cand, b, _ref(spark, tables_dir))


def derive_payment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment method and terms of every vendor candidate."""
    b = _brokers(spark, tables_dir)
    cand = V.expand_vendor_entities(b, _settings(spark, tables_dir))
    return V.derive_payment_terms(cand, b, _ref(spark, tables_dir))


def derive_bank_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank key, account and bank name of every live broker's IBAN."""
    return V.derive_bank_fields(_brokers(spark, tables_dir), _ref(spark, tables_dir))


def normalize_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every broker row's tax id, Chilean ones with the hyphen before the check character."""
    return V.normalize_tax_ids(_brokers(spark, tables_dir))


def vendor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor records of all live brokers, each in the mode of its case."""
    return records_for_cases(_brokers(spark, tables_dir), _settings(spark, tables_dir), _ref(spark, tables_dir))


def verify_vendor_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live broker, whether the queue built from the master holds a pending row for it."""
    b = _brokers(spark, tables_dir)
    queue = records_for_cases(b, _settings(spark, tables_dir), _ref(spark, tables_dir))
    return V.verify_vendor_queue(b, queue)


def correct_vendors(spark: SparkSession, tables_dir: str, skip_host_codes: Sequence[str] = ()) -> DataFrame:
    """Queued vendors after the bulk repair of Chilean vendors outside the skip list."""
    b = _brokers(spark, tables_dir)
    queue = records_for_cases(b, _settings(spark, tables_dir), _ref(spark, tables_dir))
    return V.correct_vendors(queue, b, skip_host_codes)


def write_vendor_file(
    spark: SparkSession, tables_dir: str, sender: str = DEFAULT_SENDER, created_at=FILE_TIME
) -> str:
    """Write the interface file of all pending vendor records; returns its folder."""
    queue = records_for_cases(_brokers(spark, tables_dir), _settings(spark, tables_dir), _ref(spark, tables_dir))
    run = new_run_dir(spark, "vendor-file")
    # The queue is a stored table: the file is formatted from what was queued.
    queue.write.parquet(f"{run}/queue")
    pending = spark.read.parquet(f"{run}/queue").filter(F.col("status") == V.PENDING_VENDOR)
    path = f"{run}/file"
    V.write_vendor_file(V.vendor_file_lines(pending, sender, created_at), path)
    return path


def export_vendor_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the written interface file, read back in file order."""
    path = write_vendor_file(spark, tables_dir)
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("pos"),
        F.col("value").alias("line"),
    )


def read_vendor_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors regrouped from the written interface file, with the trailer check."""
    path = write_vendor_file(spark, tables_dir)
    return V.read_vendor_file(spark, path)


def sync_vendors_job(
    brokers: DataFrame,
    settings: DataFrame,
    ref_codes: DataFrame,
    queue: DataFrame,
    participants: DataFrame,
    positions: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whole vendor run over the broker master.

    Finds brokers lacking master records (rejecting those that cannot be
    registered), builds vendor records for the others in the mode of their
    case, replaces the pending queue rows they supersede (sub-code records
    only append) and checks that every broker now has a pending row.
    Returns ``(next_queue, missing, verification)``.
    """
    missing = V.missing_master_records(brokers, participants, positions)
    rejected = missing.filter(F.col("rejected_reason").isNotNull()).select(F.col("broker_id").alias("__rej"))
    accepted = brokers.join(rejected, brokers["broker_id"] == rejected["__rej"], "left_anti")
    records = V.vendor_records(broker_cases(accepted), settings, ref_codes, mode=None)
    nxt = V.replace_pending_vendors(queue, records)
    return nxt, missing, V.verify_vendor_queue(accepted, nxt)


def sync_report(queue: DataFrame, missing: DataFrame, verified: DataFrame) -> DataFrame:
    """The next queue beside what the run found out about each live broker.

    A broker without a queue row (rejected, or without a finance setting) has a row of its own with
    ``queued`` false; earlier queue rows of removed broker versions have no findings.
    """
    found = verified.select("broker_id", "queued").join(missing.drop("tax_id", "position_code"), "broker_id", "full_outer")
    return queue.join(found, "broker_id", "full_outer")
