"""Credit and surety movements: typing, broker intervals, country status, plain merge."""

from decimal import Decimal

import pytest

from brokerledger.operators import movements as M
from brokerledger.plans import movements as Q
from brokerledger.plans import reference_sql
from tests.oracle import assert_matches_sql


def test_guarded_casts(spark):
    from brokerledger.functions import parsing as P

    df = spark.createDataFrame([(" 0012,50",), ("-3,5",), ("1.000,50",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(P.guarded_decimal("s", 30, 3)).collect()]
    assert got == [Decimal("12.500"), Decimal("-3.500"), None, None, None]


def test_surety_broker_codes(spark):
    df = spark.createDataFrame([("12-3",), ("12_3",), ("12",), ("12345",), (None,), ("101-",)], "idmediador string")
    got = [r[0] for r in df.select(M.surety_broker_key()).collect()]
    assert got == ["0012-0003", "0012-0003", "0012-0000", "0000-0000", None, "0101-0000"]


def test_interval_cases(spark):
    rows = [
        ("f", 1, None, "20230630", None, "20241231", "20230101"),
        ("f", 2, "20240201", None, None, "20231231", "20230101"),
        ("f", 3, None, None, "20230101", "20241231", "20221201"),
    ]
    df = spark.createDataFrame(
        rows,
        "batch_name string, line_no long, fecha_ini string, fecha_fin string, fecha_efecto string, "
        "fecha_vencimiento string, fecha_emision string",
    )
    got = {r.line_no: (str(r.start_date), str(r.end_date), r.active) for r in M.broker_interval(df).collect()}
    assert got[1] == ("2023-06-30", "2023-06-30", 0)
    assert got[2] == ("2023-12-31", "2023-12-31", 0)
    assert got[3] == ("2023-01-01", "2024-12-31", 1)


QUERIES = [
    ("type_credit_movements", "credit_movement_types"),
    ("type_surety_movements", "surety_movement_types"),
    ("resolve_broker_interval", "credit_broker_interval"),
    ("flag_unknown_country", "movement_country_status"),
    ("latest_policy_year", "policy_latest_year"),
    ("merge_portfolio_plain", "plain_portfolio_merge"),
]


@pytest.mark.parametrize("query,sql", QUERIES)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(getattr(Q, query)(spark, tables), reference_sql(sql), tables)


@pytest.mark.parametrize("query,sql", QUERIES)
def test_odd_tables(spark, odd_tables, query, sql):
    assert_matches_sql(getattr(Q, query)(spark, odd_tables), reference_sql(sql), odd_tables)
