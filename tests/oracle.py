"""Comparison of Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return "0" if v == 0 else format(v.normalize(), "f")
    if isinstance(v, float):
        return format(decimal.Decimal(repr(v)).normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns=None) -> list[tuple]:
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, sql: str, tables_dir: str, columns=None) -> None:
    """Spark rows equal DuckDB rows as multisets, column by column."""
    cols, expected = duck_rows(sql, tables_dir)
    columns = columns or cols
    got = spark_rows(df, columns)
    exp_idx = [cols.index(c) for c in columns]
    exp = [tuple(r[i] for i in exp_idx) for r in expected]
    g, e = normalized(got), normalized(exp)
    if g != e:
        gs, es = set(g), set(e)
        only_g = [r for r in g if r not in es][:5]
        only_e = [r for r in e if r not in gs][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; only in spark: {only_g}; only in sql: {only_e}"
        )
