"""Vendor master: candidates, account groups, payment terms, bank fields, tax ids, queue and file."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import vendors as V
from brokerledger.plans import reference_sql
from brokerledger.plans import vendors as Q
from tests.oracle import assert_matches_sql

LIVE = dt.datetime(2200, 1, 1)


def test_chilean_tax_ids(spark):
    # Tax ids here are made up for the test.
    rows = [(1, "111111111", 151), (2, "11111111-1", 151), (3, "111111111", 116), (4, None, 151), (5, "7", 151)]
    df = spark.createDataFrame(rows, "broker_id long, tax_id string, country_id int")
    got = {r.broker_id: (r.tax_id, r.changed) for r in V.normalize_tax_ids(df).collect()}
    assert got == {
        1: ("11111111-1", True),
        2: ("11111111-1", False),
        3: ("111111111", False),
        4: (None, False),
        5: ("-7", True),
    }


def test_account_group_and_method(spark):
    rows = [
        ("CE01", "ES", True, 1, False),
        ("CE01", "FR", True, 2, True),
        ("CE01", "FR", True, 2, False),
        ("CE14", "MX", False, 2, False),
        ("CE03", "PT", True, 1, False),
        ("CE03", "ES", True, 3, False),
        ("CE22", None, None, 4, None),
        ("CE01", None, None, 3, None),
    ]
    df = spark.createDataFrame(rows, "entity string, iso_code string, is_eu boolean, payment_form int, self_billing boolean")
    got = [tuple(r) for r in df.select(V.account_group(), V.payment_method()).collect()]
    assert got == [
        ("PNAC", "E"),
        ("PRUE", "X"),
        ("PRUE", "W"),
        ("PEXT", "O"),
        ("PNAC", "V"),
        ("PRUE", "P"),
        ("PLAT", ""),
        ("PEXT", ""),
    ]


QUERIES = [
    ("expand_vendor_entities", "vendor_candidates"),
    ("classify_account_group", "vendor_account_group"),
    ("derive_payment_terms", "vendor_payment_terms"),
    ("derive_bank_fields", "broker_bank_fields"),
    ("normalize_tax_ids", "chilean_tax_ids"),
]


@pytest.mark.parametrize("query,sql", QUERIES)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(getattr(Q, query)(spark, tables), reference_sql(sql), tables)


@pytest.mark.parametrize("query,sql", QUERIES)
def test_odd_tables(spark, odd_tables, query, sql):
    assert_matches_sql(getattr(Q, query)(spark, odd_tables), reference_sql(sql), odd_tables)


def test_vendor_records_widths_and_modes(spark, tables):
    recs = Q.vendor_records(spark, tables)
    cand = Q.expand_vendor_entities(spark, tables)
    cases = Q.broker_cases(spark.read.parquet(f"{tables}/brokers.parquet"))
    # Every non-sub-code candidate gets exactly one record.
    plain = cand.join(cases.filter("case != 'subcode'").select("broker_id"), "broker_id", "left_semi")
    assert recs.filter("change_type != 'subcode'").count() == plain.count()
    for name, width in V.FIELD_WIDTHS.items():
        if name in recs.columns:
            assert recs.filter(F.length(name) > width).count() == 0, name
    changed = recs.filter("change_type = 'changed'")
    assert changed.filter(F.col("withholding").isNotNull()).count() == 0
    assert recs.filter("change_type = 'new' and (email is null or email = '')").count() == 0


def test_queue_replacement(spark):
    # Host codes and tax ids here are made up for the test.
    cols = "host_code string, entity string, tax_id string, change_type string, status string"
    queue = spark.createDataFrame(
        [("H1", "CE01", "a", "new", V.PENDING_VENDOR), ("H1", "CE01", "a", "new", V.SENT_VENDOR),
         ("H2", "CE01", "b", "new", V.PENDING_VENDOR)],
        cols,
    )
    new = spark.createDataFrame(
        [("H1", "CE01", "a2", "changed", V.PENDING_VENDOR), ("H2", "CE01", "b2", "subcode", V.PENDING_VENDOR)], cols
    )
    got = sorted(tuple(r) for r in V.replace_pending_vendors(queue, new).select("host_code", "tax_id", "status").collect())
    assert got == [
        ("H1", "a", V.SENT_VENDOR),
        ("H1", "a2", V.PENDING_VENDOR),
        ("H2", "b", V.PENDING_VENDOR),
        ("H2", "b2", V.PENDING_VENDOR),
    ]


def test_vendor_file_round_trip(spark, tables):
    recs = Q.vendor_records(spark, tables)
    back = Q.read_vendor_file(spark, tables)
    assert back.count() == recs.count()
    assert back.filter("not trailer_ok").count() == 0
    want = sorted((r.host_code, r.entity, r.tax_id) for r in recs.select("host_code", "entity", "tax_id").collect())
    got = sorted((r.host_code, r.entity, r.tax_id or None) for r in back.select("host_code", "entity", "tax_id").collect())
    assert got == [(h, e, t or None) for h, e, t in want]
    lines = [r.line for r in Q.export_vendor_file(spark, tables).orderBy("pos").collect()]
    assert lines[0].startswith("01;") and lines[-1] == f"EOF;{recs.count():010d}"


def test_missing_master_records(spark):
    # Broker codes, tax ids and host ids here are made up for the test.
    brokers = spark.createDataFrame(
        [
            (1, "0001", "0000", "T1", dt.date(2020, 1, 1), "H1", LIVE),
            (2, "0002", "0000", "t2", dt.date(2020, 1, 1), "H2", LIVE),
            (3, "0003", "0000", "T3", None, "H3", LIVE),
        ],
        "broker_id long, broker_code string, sub_code string, tax_id string, start_date date, host_id string, "
        "removed_at timestamp",
    )
    participants = spark.createDataFrame([("T2", LIVE), ("T1", dt.datetime(2024, 1, 1))], "tax_id string, removed_at timestamp")
    positions = spark.createDataFrame([("0001-0000", LIVE), ("0002-0000", LIVE)], "position_code string, removed_at timestamp")
    got = {r.broker_id: (r.missing_participant, r.missing_position, r.rejected_reason)
           for r in V.missing_master_records(brokers, participants, positions).collect()}
    assert got == {1: (True, False, None), 3: (True, True, "no start date")}


def test_vendor_file_field_widths(spark, small_tables):
    layouts = {
        V.GENERAL_TAG: [w for _n, w in V.GENERAL_LAYOUT],
        V.BANK_TAG: [w for _n, w in V.BANK_LAYOUT],
        V.COMPANY_TAG: [w for _n, w in V.COMPANY_LAYOUT],
    }
    lines = [r.line for r in Q.export_vendor_file(spark, small_tables).orderBy("pos").collect()]
    assert lines[0].split(";")[0] == V.HEADER_TAG and len(lines[0].split(";")[2]) == 14
    for line in lines[1:-1]:
        parts = line.split(";")
        assert [len(p) for p in parts[1:]] == layouts[parts[0]], parts[0]
