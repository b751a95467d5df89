"""Commission flow: decoding, eligibility, staging, settlement header and its reports."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import commissions as C
from brokerledger.plans import commissions as Q


def _line(month="202402", country="116", policy="10210000345", broker="1902", ctype="014",
          currency="EUR", mv_num="0001", mv_type="002", sub="0000",
          collected="000000000000123450", commission="000000000000012340"):
    """A made-up commission line laid out at its fixed positions."""
    s = (month + "1" + country + policy + "20230703" + "05" + "B" + "3" + broker + "COR" + ctype
         + "ABO" + "57954771" + currency + "20240213" + mv_num + mv_type + sub
         + "000000000000000000" + "000000000000000000" + collected + commission)
    assert len(s) == 148
    return s


def test_signed_amounts(spark):
    df = spark.createDataFrame(
        [("000000000000123450",), ("00000000000012345p",), ("000000000000123457",), ("0000000000001234x0",)],
        "s string",
    )
    got = [r[0] for r in df.select(C.P.signed_amount("s")).collect()]
    assert got == [Decimal("123.450"), Decimal("-123.450"), None, None]


def test_decode_and_reject_short_lines(spark):
    rows = [
        ("f1", 1, _line()),
        ("f1", 2, _line()[:100]),
        ("f1", 3, _line(sub="    ") + "   trailing"),
    ]
    lines = spark.createDataFrame(rows, "batch_name string, line_no long, line string")
    decoded, rejects = C.read_commission_feed(lines)
    assert [r.line_no for r in rejects.collect()] == [2]
    got = {r.line_no: r for r in decoded.collect()}
    assert set(got) == {1, 3}
    assert got[1].collected_amount == Decimal("123.450")
    assert got[3].sub_code == "    "


def test_header_counts_repeated_lines_once_and_keeps_void_signs(spark):
    rows = [
        ("f1", 1, _line()),
        ("f1", 2, _line()),  # exact repeat inside the file
        ("f1", 3, _line(mv_type="003", collected="00000000000001000p")),
        ("f1", 4, _line(currency="USD")),
        ("f1", 5, _line(ctype="001")),  # not sent
        ("f2", 1, _line()),  # same line in another file counts there
    ]
    lines = spark.createDataFrame(rows, "batch_name string, line_no long, line string")
    brokers = spark.createDataFrame(
        [(1, "1902", "0000", "Ana", "Ruiz", 116, 10, "2200-01-01 00:00:00")],
        "broker_id long, broker_code string, sub_code string, first_name string, "
        "surname_or_company string, country_id int, position_id long, removed_at string",
    ).withColumn("removed_at", F.col("removed_at").cast("timestamp"))
    h = {(r.batch_name, r.currency): r for r in C.settlement_header(C.sent_lines(lines), brokers).collect()}
    assert h[("f1", "EUR")].collected_amount == Decimal("113.450")
    assert h[("f1", "EUR")].line_count == 2
    assert h[("f1", "USD")].line_count == 1
    assert h[("f2", "EUR")].line_count == 1
    assert h[("f1", "EUR")].broker_name == "Ana Ruiz"
    assert str(h[("f1", "EUR")].settlement_date) == "2024-02-29"


def test_settlement_ids_are_dense_and_shared_per_header(spark, tables):
    ids = Q.settlement_ids(spark, tables)
    sent = C.sent_lines(Q._lines(spark, tables))
    joined = ids.join(sent, ["batch_name", "line_no"])
    per_header = joined.groupBy(*C.HEADER_KEY).agg(F.countDistinct("settlement_id").alias("n"),
                                                  F.min("settlement_id").alias("id"))
    assert per_header.filter("n != 1").count() == 0
    got = sorted(r.id for r in per_header.collect())
    assert got == list(range(1, len(got) + 1))
    assert ids.count() == sent.count()


def test_transactions_unique_on_order_and_subline(spark, tables):
    tx = Q.commission_transactions(spark, tables)
    assert tx.count() == tx.select("order_id", "subline").distinct().count()
    assert tx.count() == C.sent_lines(Q._lines(spark, tables)).count()


def test_detail_sums_equal_header_sums(spark, tables):
    detail = Q.settlement_detail(spark, tables)
    header = Q.settlement_header(spark, tables)
    d = detail.agg(F.sum("collected_amount"), F.count("*")).first()
    h = header.agg(F.sum("collected_amount"), F.sum("line_count")).first()
    assert d[0] == h[0] and d[1] == h[1]
