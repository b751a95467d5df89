"""Policyholder merge: checked against a file-by-file replay written in plain Python."""

from collections import Counter

import pytest
from brokerledger.plans import policyholders as Q
from brokerledger.plans import reference_sql
from tests.oracle import assert_matches_sql, normalized


def replay(rows):
    """Apply files one by one, the way an operator would by hand."""
    state, stats = {}, {}
    by_file = {}
    for r in rows:
        by_file.setdefault(r["batch_name"], []).append(r)
    for batch in sorted(by_file):
        file_rows = sorted(by_file[batch], key=lambda r: r["line_no"])
        counts = Counter(r["num_poliza"] for r in file_rows)
        ins = chg = rej = 0
        for r in file_rows:
            key = r["num_poliza"]
            if counts[key] > 1:
                rej += 1
                continue
            if key not in state:
                state[key] = (r["idmodalidad"], r["tomador"], r["estado"], batch)
                ins += 1
            else:
                old = state[key][1]
                if old is not None and r["tomador"] is not None and old != r["tomador"]:
                    state[key] = (r["idmodalidad"], r["tomador"], r["estado"], batch)
                    chg += 1
        stats[batch] = (ins, chg, rej)
    return state, stats


def _rows(spark, tables_dir):
    return [r.asDict() for r in Q._feed(spark, tables_dir).collect()]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_merge_equals_replay(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    state, stats = replay(_rows(spark, tables_dir))
    got = Q.load_policyholders(spark, tables_dir)
    expected = [(k, *v) for k, v in state.items()]
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)
    got_stats = Q.policyholder_merge_stats(spark, tables_dir)
    assert normalized(tuple(r) for r in got_stats.collect()) == normalized((b, *v) for b, v in stats.items())


def test_reference_sql(spark, tables):
    assert_matches_sql(Q.load_policyholders(spark, tables), reference_sql("policyholder_state"), tables)
    assert_matches_sql(Q.policyholder_merge_stats(spark, tables), reference_sql("policyholder_file_counts"), tables)
