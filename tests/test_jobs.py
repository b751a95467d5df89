"""Rules that only show when jobs run again, or over several files."""

import datetime as dt
import random
import threading
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brokerledger.operators import commissions as C
from brokerledger.operators import portfolio as PF
from brokerledger.operators import receipts as R
from brokerledger.plans import accounting, commissions, receipts
from brokerledger.plans import portfolio as plan
from brokerledger.sources.feeds import read_delimited_feed
from brokerledger.sources.store import TableStore, new_run_dir
from brokerledger.sources.tables import read_table


def test_second_close_sends_nothing_even_with_null_keys(spark, small_tables):
    credits = read_table(spark, small_tables, "commission_credits").withColumn("subline", F.lit(None).cast("string"))
    periods, store = read_table(spark, small_tables, "periods"), TableStore(spark, new_run_dir(spark, "close-test"))
    first = accounting.close_period_job(credits, periods, store, dt.datetime(2025, 1, 1)).count()
    assert first > 0
    assert accounting.close_period_job(credits, periods, store, dt.datetime(2025, 1, 2)).count() == 0


def test_unreadable_table_is_no_missing_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("never_written") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception) as error:
        store.read("broken")
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)


def test_rerun_without_rows_clears_the_file(spark):
    store = TableStore(spark, new_run_dir(spark, "store-test"))
    rows = spark.createDataFrame([("20240101", 1), ("20240102", 2)], "batch_name string, n int")
    store.replace_batches("t", rows, ["20240101", "20240102"])
    store.replace_batches("t", rows.limit(0), ["20240101"])
    assert [tuple(r) for r in store.read("t").select("batch_name", "n").collect()] == [("20240102", 2)]


def test_file_run_again_is_worked_out_once_and_written_by_several_tasks(spark):
    store = TableStore(spark, new_run_dir(spark, "store-once"))
    store.replace_batches("t", spark.createDataFrame([("a", 1), ("b", 2)], "batch_name string, n int"), ["a", "b"])
    worked_out = spark.sparkContext.accumulator(0)

    def count(n: int) -> int:
        worked_out.add(1)
        return n

    rows = spark.range(0, 40, 1, 4).select(F.lit("a").alias("batch_name"), F.udf(count, "int").asNondeterministic()(F.col("id").cast("int")).alias("n"))
    store.replace_batches("t", rows.filter("n >= 0"), ["a"])
    assert worked_out.value == 40
    stored = store.read("t")
    assert sorted(r.n for r in stored.filter("batch_name = 'a'").collect()) == list(range(40))
    assert [r.n for r in stored.filter("batch_name = 'b'").collect()] == [2]
    assert stored.filter("batch_name = 'a'").select("_metadata.file_path").distinct().count() == 4


def test_month_without_a_fitting_period_stays(spark):
    months = spark.createDataFrame([("202401",), ("202402",)], "close_month string")
    live = dt.datetime(2200, 1, 1)
    periods = spark.createDataFrame(
        [(1, "Mensual", dt.date(2024, 1, 5), dt.date(2024, 3, 1), live), (2, "Mensual", dt.date(2024, 2, 1), dt.date(2024, 3, 1), live)],
        "period_id long, calendar_name string, start_date date, end_date date, removed_at timestamp",
    )
    assert {r.close_month: r.period_id for r in C.assign_period(months, periods).collect()} == {"202401": None, "202402": 2}


def _movement(kind, line, host, rate=None, **other):
    day, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    row = {
        "policy_key": f"{kind}|1|{host}", "kind": kind, "product_line": "1", "policy": "1", "bond": Decimal(7),
        "host_bond": host and Decimal(host), "year": 1, "issue_date": day, "effective_date": day, "expiry_date": end,
        "broker_key": "A", "share": Decimal(100), "start_date": day, "end_date": end, "special_issue_rate": rate,
        "special_renewal_rate": rate, "holder_name": "", "country_id": 116, "active": 1, "source_batch": "f", "source_line": line,
        "batch_name": "f", "line_no": line, "movement_type": 1, "status": "PENDIENTE",
    }
    return tuple({**row, **other}.values())


SCHEMA = PF.PORTFOLIO_SCHEMA + ", batch_name string, line_no bigint, movement_type int, status string"


def test_new_row_inherits_rates_from_an_earlier_row_only(spark):
    stored = spark.createDataFrame([_movement("credit", 1, None, Decimal("0.150"))], SCHEMA).select(*PF.PORTFOLIO_COLUMNS)
    later = {"start_date": dt.date(2024, 6, 1), "effective_date": dt.date(2024, 6, 1)}
    moves = spark.createDataFrame(
        [_movement("credit", 2, None, **later), _movement("credit", 3, None, policy_key="other")], SCHEMA
    )
    after, _ = PF.apply_movements(stored, moves, cut=plan.checkpointed)
    rates = {r.source_line: r.special_issue_rate for r in after.collect()}
    assert rates == {1: Decimal("0.150"), 2: Decimal("0.150"), 3: None}


def test_portfolio_of_the_odd_tables(spark, odd_tables):
    credit, surety = (read_table(spark, odd_tables, f"{k}_movements") for k in ("credit", "surety"))
    moves = plan.typed_movements(credit, surety, read_table(spark, odd_tables, "ref_codes"))
    lines = credit.drop("line_no").distinct().count() + surety.drop("line_no").distinct().count()
    assert moves.count() == lines
    whole = moves.filter("product_line is not null and policy is not null")
    assert whole.select("policy_key").distinct().count() == whole.select("kind", "product_line", "policy").distinct().count()
    errors = moves.filter(F.col("status") == "ERROR_PAIS").filter("kind = 'credit'")
    assert plan.unapplied(moves, PF.empty_portfolio(spark), PF.CREDIT).count() == moves.filter("kind = 'credit'").count() >= errors.count() > 0


# A made-up issue and two collections that it releases; the fields not named are the same in all rows.
RECEIPT = {
    "fecha_datos": "20240105", "cod_operacion": "10100000001", "num_recibo": "7", "tipo_mvto": "13", "num_mvto": "1", "fecha_mvto": "20240105",
    "tipo_recibo": "1", "importe_total_recibo": "10,00", "importe_cobrado": "10,00", "situacion_recibo": "12", "iddivisa": "978",
    "idpais": "116", "num_periodo": "1", "cod_riesgo": "1", "cod_gravamen": "1", "importe_mvto_riesgo": "100,05", "cod_aval": "0",
}


def _receipts(spark, rows):
    fields = ["batch_name", "line_no", *R.RECEIPT_FIELDS]
    full = [{"batch_name": batch, "line_no": line, **RECEIPT, **own} for batch, line, own in rows]
    schema = ", ".join(f"{f} {'bigint' if f == 'line_no' else 'string'}" for f in fields)
    return spark.createDataFrame([tuple(row.get(f) for f in fields) for row in full], schema)


def test_coverage_equals_a_reading_day_by_day(spark):
    pick = random.Random(4)
    first = dt.date(2024, 1, 1)
    rows = []
    for _ in range(60):
        start = first + dt.timedelta(pick.randrange(40))
        rows.append((
            "101", str(pick.randrange(6)), "0", pick.choice(["0001-0000", "0002-0000", "0000-0000"]), Decimal(pick.choice([50, 100])),
            start, start + dt.timedelta(pick.randrange(-1, 12)), pick.choice([1, 1, 1, 2]),
        ))
    table = spark.createDataFrame(
        rows, "product_line string, policy string, bond string, broker_key string, share decimal(18,3), start_date date, end_date date, active int"
    )
    expected = set()
    for policy in {r[1] for r in rows}:
        held = [r for r in rows if r[1] == policy and r[7] == 1 and not r[3].startswith("0000") and r[5] <= r[6]]
        days = [first + dt.timedelta(d) for d in range(60)]
        who = []
        for day in days:
            shares = {}
            for r in held:
                if r[5] <= day <= r[6]:
                    shares[r[3]] = max(r[4], shares.get(r[3], 0))
            who.append(sorted(shares.items()))
        covered = [i for i, shares in enumerate(who) if shares]
        at = covered[0] if covered else len(days)
        while covered and at <= covered[-1]:
            to = at
            while to < covered[-1] and who[to + 1] == who[at]:
                to += 1
            expected.add(("101", policy, "0", days[at], days[to], ",".join(k for k, _ in who[at]), sum(s for _, s in who[at])))
            at = to + 1
    got = [tuple(r) for r in PF.coverage(table).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_cube_totals_do_not_depend_on_the_dimensions(spark, small_tables):
    totals = set()
    for dimensions in ([], ["currency"], ["product_line", "batch_name", "sub_code"]):
        cube = commissions.query_cube(spark, small_tables, dimensions)
        totals.add(tuple(cube.agg(F.sum("collected_amount"), F.sum("collected_commission"), F.sum("lines")).first()))
    assert len(totals) == 1
    with pytest.raises(ValueError):
        commissions.query_cube(spark, small_tables, ["broker"])


def test_name_patterns(spark):
    names = spark.createDataFrame([("aXb.txt",), ("ab_txt",), ("ab.txt",)], "batch_name string")
    match = lambda p: sorted(r[0] for r in names.filter(commissions.name_matches(p)).collect())
    assert match(" a%.txt ") == ["aXb.txt", "ab.txt"] and match("ab_txt") == ["ab.txt", "ab_txt"]
    assert match("AB%") == [] and len(match(None)) == len(match(" ")) == 3


def test_lines_are_numbered_when_a_file_is_read_in_pieces(spark, tmp_path):
    # Made-up lines with signs that other readers treat specially.
    files = {name: [f'{i}|"q{i}|\\|| é {"x" * (i % 50)}|' for i in range(count)] for name, count in (("a", 3000), ("b", 1), ("c", 700))}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = read_delimited_feed(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.fields for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {(name, i + 1): [f or None for f in line.split("|")] for name, lines in files.items() for i, line in enumerate(lines)}


def test_receipts_go_to_the_brokers_of_their_day(spark):
    day = lambda n, feed="MVREC": f"7301_{feed}_PRD_2024030{n}"
    key = {"policy_key": "credit|101|00000001", "product_line": "101", "policy": "00000001", "bond": None}
    stored = spark.createDataFrame([_movement("credit", 1, None, **key, broker_key="0001-0000")], SCHEMA).select(*PF.PORTFOLIO_COLUMNS)
    # On the third, the stored broker's interval shrinks to nothing and another broker takes over.
    ended = {**key, "batch_name": day(3, "MVCAR"), "end_date": dt.date(2024, 1, 1), "active": 0}
    moves = [_movement("credit", 1, None, **ended, broker_key="0001-0000"), _movement("credit", 2, None, **{**ended, "end_date": dt.date(2024, 12, 31), "active": 1}, broker_key="0002-0000")]
    issue = {"tipo_mvto": "15", "situacion_recibo": "21"}
    loaded = _receipts(spark, [(day(n), n, {**issue, "num_recibo": str(n)}) for n in (2, 3, 4)])
    got = receipts.daily_receipts(loaded, stored, spark.createDataFrame(moves, SCHEMA)).collect()
    assert sorted((r.day.day, r.line_no, r.broker_key, r.status) for r in got) == [
        (2, 2, "0001-0000", "ENVIADA"), (3, 3, "0002-0000", "ENVIADA"), (4, 4, "0002-0000", "ENVIADA")
    ]


def test_movement_rules_are_written_out_once_a_session(spark, monkeypatch):
    """A session that applies file after file doesn't build the long expression again for each."""
    columns = {name: "string" for name in PF.MOVEMENT_COLUMNS} | PF.ROW_TYPES | {"line_no": "bigint", "movement_type": "int"}
    moves = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    PF.fold(PF.empty_portfolio(spark), moves)
    monkeypatch.delattr(PF, "apply_movement")
    assert PF.fold(PF.empty_portfolio(spark), moves).count() == 0
