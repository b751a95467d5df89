"""Reading the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Callers pass the columns they need so that the scan reads only those
(the plan shows them in ``ReadSchema``).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "commission_lines",
    "receipt_movements",
    "credit_movements",
    "surety_movements",
    "policyholder_feed",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df
