"""Accounting close: entries, export once, ledger rows, resent marks and deltas."""

import datetime as dt
import os
from decimal import Decimal as D

from brokerledger.operators import accounting as A
from brokerledger.plans import accounting as Q
from brokerledger.plans import reference_sql
from brokerledger.sources.ledger import LEDGER_TABLE
from brokerledger.sources.store import TableStore, new_run_dir
from tests.oracle import assert_matches_sql


def test_close_matches_reference_sql(spark, tables):
    assert_matches_sql(Q.close_period(spark, tables), reference_sql("accounting_entries"), tables)


def test_close_odd_tables(spark, odd_tables):
    assert_matches_sql(Q.close_period(spark, odd_tables), reference_sql("accounting_entries"), odd_tables)


def test_second_close_exports_nothing(spark, small_tables):
    store = TableStore(spark, new_run_dir(spark, "close-test"))
    credits = spark.read.parquet(f"{small_tables}/commission_credits.parquet")
    periods = spark.read.parquet(f"{small_tables}/periods.parquet")
    first = Q.close_period_job(credits, periods, store, dt.datetime(2025, 1, 1, 6))
    n = first.count()
    assert n > 0
    second = Q.close_period_job(credits, periods, store, dt.datetime(2025, 1, 2, 6))
    assert second.count() == 0
    assert store.read(Q.SENT_LEDGER).count() == n
    exports = sorted(os.listdir(store.path("exports")))
    assert exports == ["COMMISSIONS_20250101_060000_CE01.csv", "COMMISSIONS_20250102_060000_CE01.csv"]
    runs = store.read(LEDGER_TABLE).collect()
    assert sorted(r.status for r in runs) == ["SUCCESS", "SUCCESS"]


def test_mark_resent_and_delta(spark):
    cols = "order_id string, movement_type int, risk_code string, amount decimal(18,3), status string"
    ledger = spark.createDataFrame(
        [("A", 13, "1", D(10), A.SENT), ("A", 13, "1", D(5), A.SENT), ("B", 13, "1", D(7), A.SENT),
         ("C", 13, None, D(1), A.SENT), ("C", 13, None, D(2), A.SENT)],
        cols,
    )
    got = sorted((r.order_id, r.status) for r in A.mark_resent(ledger).collect())
    assert got == [("A", A.RESENT), ("A", A.RESENT), ("B", A.SENT), ("C", A.RESENT), ("C", A.RESENT)]
    entries = spark.createDataFrame([("A", 13, "1", D(20), A.SENT), ("D", 13, "1", D(3), A.SENT)], cols)
    delta = {r.order_id: r.delta_amount for r in A.accounting_delta(entries, ledger).collect()}
    assert delta == {"A": 5, "D": 3}
