"""Named queries of report visibility and key checks, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.functions.parsing import is_live
from brokerledger.operators import reporting as R
from brokerledger.plans import commissions
from brokerledger.sources.tables import read_table

DEFAULT_NOW = dt.datetime(2025, 1, 1)


def visible_positions(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per user and period, the positions whose report rows the user may see."""
    return R.visible_positions(
        read_table(spark, tables_dir, "access_grants"), read_table(spark, tables_dir, "position_links"), now
    )


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker and classifier keys that occur more than once."""
    return R.duplicate_dimension_keys(read_table(spark, tables_dir, "brokers"), read_table(spark, tables_dir, "ref_codes"))


def user_settlement_report(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Monthly totals per user over the settlement headers of the positions the user may see."""
    positions = (
        read_table(spark, tables_dir, "brokers").filter(is_live("removed_at"))
        .groupBy("broker_code", "sub_code").agg(F.min("position_id").alias("position"))
    )
    header = commissions.settlement_header(spark, tables_dir).select(
        "broker_code", "sub_code", "close_month", "currency", "collected_amount", "collected_commission"
    )
    placed = header.join(positions, ["broker_code", "sub_code"]).join(
        commissions.assign_period(spark, tables_dir), "close_month"
    )
    seen = placed.join(visible_positions(spark, tables_dir, now), ["period_id", "position"])
    return seen.groupBy("user_name", "close_month", "currency").agg(
        F.sum("collected_amount").cast("decimal(38,3)").alias("collected_amount"),
        F.sum("collected_commission").cast("decimal(38,3)").alias("collected_commission"),
        F.count(F.lit(1)).alias("headers"),
    )
