"""Portfolio rules worked by hand: upserts, renewals, transfers, bonds and no-effect movements."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from brokerledger.operators import portfolio as PF
from brokerledger.plans import portfolio as plan
from brokerledger.sources.store import TableStore, new_run_dir
from brokerledger.sources.tables import read_table

D1 = dt.date


def _moves(spark, rows):
    """Credit movements in portfolio shape; rows are (line, type, broker, year, start, end, eff, exp, share)."""
    out = []
    for line, mtype, broker, year, start, end, eff, exp, share in rows:
        out.append(
            (
                PF.CREDIT + "|101|10000001", "credit", "101", "10000001", None, None, year, eff, eff, exp, broker,
                D(share), start, end, None, None, "", 116,
                PF.ZERO_LENGTH if start == end else PF.ACTIVE, f"f{line:02d}", line,
                f"f{line:02d}", line, mtype, "PENDIENTE",
            )
        )
    schema = PF.PORTFOLIO_SCHEMA + ", batch_name string, line_no bigint, movement_type int, status string"
    return spark.createDataFrame(out, schema)


def _apply(spark, rows, portfolio=None):
    portfolio = portfolio if portfolio is not None else PF.empty_portfolio(spark)
    return PF.apply_movements(portfolio, _moves(spark, rows), cut=plan.checkpointed)


def _state(df):
    return sorted(
        (r.broker_key, r.year, str(r.start_date), str(r.end_date), float(r.share), r.active)
        for r in df.collect()
    )


def test_insert_then_update_same_broker(spark):
    rows = [
        (1, 1, "A", 1, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 100),
        (2, 1, "A", 1, D1(2024, 1, 1), D1(2024, 6, 30), D1(2024, 1, 1), D1(2024, 12, 31), 50),
    ]
    portfolio, outcomes = _apply(spark, rows)
    assert _state(portfolio) == [("A", 1, "2024-01-01", "2024-06-30", 50.0, 1)]
    assert sorted((r.line_no, r.outcome) for r in outcomes.collect()) == [(1, "inserted"), (2, "updated")]


def test_renewal_carries_every_active_broker_at_movement_share(spark):
    y1 = [
        (1, 1, "A", 1, D1(2023, 1, 1), D1(2023, 12, 31), D1(2023, 1, 1), D1(2023, 12, 31), 100),
        (2, 1, "B", 1, D1(2023, 1, 1), D1(2023, 12, 31), D1(2023, 1, 1), D1(2023, 12, 31), 100),
        (3, 2, "A", 2, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 50),
    ]
    portfolio, _ = _apply(spark, y1)
    state = _state(portfolio)
    assert ("A", 2, "2024-01-01", "2024-12-31", 50.0, 1) in state
    assert ("B", 2, "2024-01-01", "2024-12-31", 50.0, 1) in state
    assert ("A", 1, "2023-01-01", "2023-12-31", 100.0, 1) in state
    assert len(state) == 4


def test_renewal_moves_pending_transfer(spark):
    y1 = [
        (1, 1, "A", 1, D1(2023, 1, 1), D1(2023, 12, 31), D1(2023, 1, 1), D1(2023, 12, 31), 100),
    ]
    portfolio, _ = _apply(spark, y1)
    transfer = _moves(spark, [(9, 1, "B", 1, D1(2023, 6, 1), D1(2023, 12, 31), D1(2023, 1, 1), D1(2023, 12, 31), 100)])
    transfer = transfer.withColumn("active", F.lit(PF.TRANSFER)).select(*PF.PORTFOLIO_COLUMNS)
    portfolio = portfolio.unionByName(transfer)
    renew = [(3, 2, "A", 2, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 100)]
    after, _ = _apply(spark, renew, portfolio)
    state = _state(after)
    assert ("B", 2, "2024-01-01", "2024-12-31", 100.0, 1) in state
    assert not any(s[0] == "A" and s[1] == 2 for s in state)


def test_modification_shortening_expiry_moves_transfers(spark):
    base = [(1, 1, "A", 1, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 100)]
    portfolio, _ = _apply(spark, base)
    transfer = _moves(spark, [(9, 1, "B", 1, D1(2025, 1, 1), D1(2025, 12, 31), D1(2025, 1, 1), D1(2025, 12, 31), 100)])
    transfer = transfer.withColumn("active", F.lit(PF.TRANSFER)).select(*PF.PORTFOLIO_COLUMNS)
    portfolio = portfolio.unionByName(transfer)
    cut = [(2, 3, "A", 1, D1(2024, 1, 1), D1(2024, 6, 30), D1(2024, 1, 1), D1(2024, 6, 30), 100)]
    after, _ = _apply(spark, cut, portfolio)
    moved = [r for r in after.collect() if r.broker_key == "B"]
    assert [str(r.start_date) for r in moved] == ["2024-07-01"]
    # A second, later end moves nothing: only the first modification is reported.
    again = [*cut, (3, 3, "A", 1, D1(2024, 1, 1), D1(2024, 9, 30), D1(2024, 1, 1), D1(2024, 9, 30), 100)]
    report = plan.moved_transfers(portfolio, _moves(spark, again)).collect()
    assert [(r.broker_key, str(r.old_start_date), str(r.new_start_date), r.moved_by_line) for r in report] == [
        ("B", "2025-01-01", "2024-07-01", 2)
    ]


def test_renewal_of_unknown_policy_has_no_effect(spark):
    renew = [(1, 2, "A", 2, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 100)]
    portfolio, outcomes = _apply(spark, renew)
    assert portfolio.count() == 0
    assert [r.outcome for r in outcomes.collect()] == ["no_effect"]


def test_rates_are_those_at_the_time_of_the_movement(spark):
    # B takes over B's stored rates, also when the stored row is gone from the latest expiry later on.
    stored = _moves(spark, [(1, 1, "B", 1, D1(2023, 1, 1), D1(2023, 12, 31), D1(2023, 1, 1), D1(2023, 12, 31), 100)])
    stored = stored.withColumns({"special_issue_rate": F.lit(D("1.5")), "special_renewal_rate": F.lit(D(0))})
    moves = [
        (2, 1, "A", 2, D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), 100),
        (3, 1, "B", 2, D1(2024, 2, 1), D1(2024, 12, 31), D1(2024, 2, 1), D1(2024, 12, 31), 100),
        (4, 1, "B", 2, D1(2024, 2, 1), D1(2024, 11, 30), D1(2024, 2, 1), D1(2024, 12, 31), 100),
    ]
    rows = plan.inherited_rates(stored.select(*PF.PORTFOLIO_COLUMNS), _moves(spark, moves)).collect()
    assert sorted((r.line_no, r.special_issue_rate, r.special_renewal_rate) for r in rows) == [
        (2, None, None), (3, D("1.500"), None)
    ]


def test_daily_copies_hold_the_state_before_the_days_first_load(spark):
    year = (D1(2024, 1, 1), D1(2024, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31))
    moves = _moves(spark, [(1, 1, "A", 1, *year, 100), (2, 1, "A", 1, *year, 50), (3, 1, "B", 1, *year, 10), (4, 1, "A", 1, *year, 20)])
    day = F.when(F.col("line_no") < 3, "20240301").when(F.col("line_no") == 3, "20240302").otherwise("20240305")
    moves = moves.withColumn("batch_name", F.concat(F.lit("7301_MVCAR_PRD_"), day))
    history = PF.portfolio_history(PF.empty_portfolio(spark), moves).checkpoint()
    days = spark.createDataFrame([(D1(2024, 3, d),) for d in (1, 2, 3, 5, 6)], "snapshot_date date")
    copies = plan.daily_copies(history, days).collect()
    assert sorted((r.snapshot_date.day, r.broker_key, int(r.share)) for r in copies) == [
        (2, "A", 50), (3, "A", 50), (3, "B", 10), (5, "A", 50), (5, "B", 10), (6, "A", 20), (6, "B", 10)
    ]
    store = TableStore(spark, new_run_dir(spark, "copies"))
    plan.write_copies(store, history, days)
    written = store.read(plan.SNAPSHOTS)
    assert sorted(map(str, written.select(*copies[0].__fields__).collect())) == sorted(map(str, copies))
    counts = plan.row_counts(history, days).collect()
    assert sorted((r.snapshot_date.day, r.portfolio_rows) for r in counts) == [(1, 0), (2, 1), (3, 2), (5, 2), (6, 2)]


def _bonds(spark, rows):
    """Bond movements in portfolio shape; rows are (line, type, bond, broker, effective, expiry)."""
    out = [
        (
            "surety|301|20000001", "surety", "301", "20000001", D(bond), D(900 + bond), 0, eff, eff, exp, broker,
            D(100), eff, exp, None, None, "Holder", 28, PF.ACTIVE, f"f{line:02d}", line, f"f{line:02d}", line, mtype, "PENDIENTE",
        )
        for line, mtype, bond, broker, eff, exp in rows
    ]
    return spark.createDataFrame(out, PF.PORTFOLIO_SCHEMA + ", batch_name string, line_no bigint, movement_type int, status string")


Y23, E23, Y24, E24, E25 = D1(2023, 1, 1), D1(2023, 12, 31), D1(2024, 1, 1), D1(2024, 12, 31), D1(2025, 12, 31)


def test_new_bond_row_takes_the_rates_of_another_bond_of_the_policy(spark):
    stored = _bonds(spark, [(1, 1, 1, "A", Y23, E23), (2, 1, 2, "A", Y23, E24), (3, 1, 3, "B", Y23, E25)])
    rate = F.when(F.col("bond") == 1, D("1.5")).when(F.col("bond") == 2, D("0.5")).otherwise(D("2.5"))
    stored = stored.withColumns({"special_issue_rate": rate, "special_renewal_rate": F.lit(D(0)), "host_bond": F.lit(None)})
    rows = plan.inherited_rates(stored.select(*PF.PORTFOLIO_COLUMNS), _bonds(spark, [(4, 1, 4, "A", Y24, E24), (5, 1, 1, "C", Y24, E24)]))
    assert sorted((r.line_no, r.special_issue_rate, r.special_renewal_rate) for r in rows.collect()) == [(4, D("0.500"), None), (5, None, None)]


def test_bond_renewal_carries_each_broker_that_has_its_dates(spark):
    stored = _bonds(spark, [(1, 1, 1, "A", Y24, E24), (2, 1, 1, "B", Y24, E24), (3, 1, 1, "C", Y23, E23), (4, 1, 2, "D", Y24, E24)])
    stored = stored.select(*PF.PORTFOLIO_COLUMNS)
    after, outcomes = PF.apply_movements(stored, _bonds(spark, [(5, 2, 1, "X", Y24, E25), (6, 2, 1, "A", E23, E25)]), cut=plan.checkpointed)
    assert sorted((r.broker_key, int(r.bond), r.end_date) for r in after.collect()) == [("A", 1, E25), ("B", 1, E25), ("C", 1, E23), ("D", 2, E24)]
    assert sorted((r.line_no, r.outcome) for r in outcomes.collect()) == [(5, "updated"), (6, "no_effect")]
    # A pending transfer of the bond displaces its active rows and becomes active itself.
    waiting = stored.withColumn("active", F.when(F.col("broker_key") == "B", PF.TRANSFER).otherwise(F.col("active")))
    after, _ = PF.apply_movements(waiting, _bonds(spark, [(5, 2, 1, "A", Y24, E25)]), cut=plan.checkpointed)
    assert sorted((r.broker_key, r.end_date, r.active) for r in after.filter("bond = 1").collect()) == [("A", E24, 1), ("B", E25, 1), ("C", E23, 1)]


def test_bonds_keep_the_country_they_came_with(spark, small_tables):
    raw = read_table(spark, small_tables, "surety_movements").withColumn("idpais", F.lit("28"))
    rows = PF.surety_movement_rows(raw, read_table(spark, small_tables, "ref_codes"))
    assert [r.country_id for r in rows.select("country_id").distinct().collect()] == [28]


def test_thousands_of_movements_of_one_policy_are_one_fold(spark):
    start = lambda i: D1(2000, 1, 1) + dt.timedelta(days=i % 1000)
    rows = [(i, 1, "A", 1, start(i), D1(2030, 1, 1), start(i), D1(2030, 1, 1), i) for i in range(5000)]
    moves = _moves(spark, rows).withColumn("batch_name", F.lit("f"))
    portfolio, outcomes = _apply_rows(spark, moves)
    assert sorted(int(r.share) for r in portfolio.select("share").collect()) == list(range(4000, 5000))
    assert {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()} == {"inserted": 1000, "updated": 4000}


def _apply_rows(spark, moves):
    return PF.apply_movements(PF.empty_portfolio(spark), moves, cut=plan.checkpointed)


def test_versions_count_in_the_order_they_were_published(spark):
    store = TableStore(spark, new_run_dir(spark, "versions"))
    held = lambda before=None: plan.current_portfolio(store, before).first().n
    for n, version in enumerate(["MVCAR_1", "MVFID_1", "MVCAR_2"]):
        plan.publish_portfolio(store, spark.createDataFrame([(n,)], "n int"), version)
    assert (held(), held("MVCAR_2"), held("MVFID_1")) == (2, 1, 0)
    plan.publish_portfolio(store, spark.createDataFrame([(7,)], "n int"), "MVFID_1")
    assert (held(), held("MVCAR_2")) == (2, 7)


def test_job_starts_from_the_stored_portfolio(spark, small_tables):
    stored = read_table(spark, small_tables, "portfolio")
    portfolio = plan.process_movements(spark, small_tables)
    assert portfolio.count() > stored.count()
    untouched = portfolio.filter(F.col("source_batch").isNull()).count()
    assert 0 < untouched <= stored.count()


def test_applied_movements_are_marked_without_a_lookup(spark, small_tables, capsys):
    feeds = [read_table(spark, small_tables, name) for name in ("credit_movements", "surety_movements", "ref_codes")]
    store = TableStore(spark, new_run_dir(spark, "sent-test"))
    _, history, outcomes = plan.run_movement_job(*feeds, store, D1(2025, 1, 1), plan.stored_portfolio(spark, small_tables))
    line = lambda df: sorted(tuple(r) for r in df.select("batch_name", "line_no").collect())
    sent = history.filter(F.col("status") == PF.SENT)
    assert 0 < sent.count() < history.count()
    assert line(sent) == line(outcomes)
    plan.mark_sent(history).explain()
    assert "Join" not in capsys.readouterr().out
