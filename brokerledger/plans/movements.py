"""Named queries over the credit and surety movement feeds, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators import movements as M
from brokerledger.sources.tables import read_table


def _credit(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "credit_movements")


def _surety(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "surety_movements")


def type_credit_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed credit history rows with guarded casts and padded broker keys."""
    return M.type_credit_movements(_credit(spark, tables_dir))


def type_surety_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed surety history rows with normalised broker codes and cleaned holder names."""
    return M.type_surety_movements(_surety(spark, tables_dir))


def resolve_broker_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker interval (start, end, active) of every credit movement."""
    return M.broker_interval(_credit(spark, tables_dir))


def flag_unknown_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending or country-error status of every credit and surety movement."""
    ref = read_table(spark, tables_dir, "ref_codes")
    credit = M.country_status(_credit(spark, tables_dir).select("batch_name", "line_no", "idpais"), ref)
    surety = M.country_status(_surety(spark, tables_dir).select("batch_name", "line_no", "idpais"), ref)
    return credit.select(F.lit("credit").alias("feed"), "batch_name", "line_no", "status").unionByName(
        surety.select(F.lit("surety").alias("feed"), "batch_name", "line_no", "status")
    )


def latest_policy_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest policy year seen per product line and policy."""
    return M.latest_policy_year(_credit(spark, tables_dir))


def pending_credit_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed credit movements with interval and country status, pending ones only."""
    typed = M.typed_credit_with_status(_credit(spark, tables_dir), read_table(spark, tables_dir, "ref_codes"))
    return typed.filter(F.col("status") == M.PENDING)


def merge_portfolio_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio after upserting every pending credit movement on product, policy, broker and start."""
    return M.merge_portfolio_plain(pending_credit_movements(spark, tables_dir))
