"""Named queries of the policyholder merge, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerledger.operators import policyholders as PH
from brokerledger.plans.policyholder_job import run_policyholder_job
from brokerledger.sources.store import TableStore, new_run_dir
from brokerledger.sources.tables import read_table


def _feed(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "policyholder_feed")


def load_policyholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policyholder table after merging every file in file-name order."""
    store = TableStore(spark, new_run_dir(spark, "policyholders"))
    state = run_policyholder_job(_feed(spark, tables_dir), store)
    return state.select("num_poliza", "idmodalidad", "tomador", "estado", "last_batch")


def policyholder_merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: policies inserted, overwritten and rows rejected as repeats."""
    return PH.merge_stats(PH.classify_policyholder_rows(_feed(spark, tables_dir)))
