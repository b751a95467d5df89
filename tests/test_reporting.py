"""Report visibility per user and period, and duplicate lookup keys."""

import datetime as dt

from brokerledger.operators import reporting as R
from brokerledger.plans import reference_sql
from brokerledger.plans import reporting as Q
from tests.oracle import assert_matches_sql

LIVE = dt.datetime(2200, 1, 1)
NOW = dt.datetime(2025, 1, 1)


def test_visible_positions_matches_reference_sql(spark, tables):
    assert_matches_sql(Q.visible_positions(spark, tables), reference_sql("visible_positions"), tables)


def test_visible_positions_odd_tables(spark, odd_tables):
    assert_matches_sql(Q.visible_positions(spark, odd_tables), reference_sql("visible_positions"), odd_tables)


def test_duplicate_keys_match_reference_sql(spark, tables):
    assert_matches_sql(Q.duplicate_dimension_keys(spark, tables), reference_sql("duplicate_dimension_keys"), tables)


def test_each_grant_kind(spark):
    # User names and grants here are made up for the test.
    links = spark.createDataFrame(
        [(1, 1, 7, "boss"), (1, 2, 7, "boss"), (2, 2, 7, "mid"), (3, 3, 7, None), (3, 4, 7, None), (None, None, 7, None)],
        "ancestor_position long, descendant_position long, period_id long, holder_user string",
    )
    grants = spark.createDataFrame(
        [(1, "helper", "POS", "1", LIVE), (2, "audit", "ALL", None, LIVE), (3, "old", "POS", "1", dt.datetime(2024, 1, 1)),
         (4, "lower", "pos", "1", LIVE)],
        "grant_id long, user_name string, grant_type string, grant_value string, removed_at timestamp",
    )
    got = sorted(tuple(r) for r in R.visible_positions(grants, links, NOW).collect())
    assert got == [
        ("audit", 7, 1), ("audit", 7, 2), ("audit", 7, 3), ("audit", 7, 4),
        ("boss", 7, 1), ("boss", 7, 2),
        ("helper", 7, 1), ("helper", 7, 2),
        ("mid", 7, 2),
    ]
