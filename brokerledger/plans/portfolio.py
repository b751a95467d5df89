"""The portfolio job and its named queries, each query a function of ``(spark, tables_dir)``.

``run_movement_job`` processes credit (MVCAR) and surety (MVFID) movement
files:

1. keeps one copy of the portfolio per day, taken before that day's first
   load, and marks copies older than three months as expired;
2. removes exact repeated lines of each file, types the movements and checks
   their country (``PENDIENTE`` or ``ERROR_PAIS``), and replaces each file's
   rows in the movement history;
3. applies every pending movement, in (file, line) order per policy, to the
   portfolio, in one fold per policy (see :mod:`brokerledger.operators.portfolio`);
4. marks applied movements sent (``ENVIADO``) and records one outcome per
   movement, ``no_effect`` included;
5. writes the next portfolio version and a run-ledger row per file.

The named queries start from the stored portfolio table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerledger.functions.parsing import file_date
from brokerledger.operators import movements as M
from brokerledger.operators import portfolio as PF
from brokerledger.operators.receipts import first_copy_per_file
from brokerledger.sources import ledger
from brokerledger.sources.store import TableStore, at_once, batch_names, new_run_dir, partition_dir, checkpointed
from brokerledger.sources.tables import read_table

INTERFACE = "MOVEMENTS"
HISTORY = "movement_history"
OUTCOMES = "movement_outcomes"
SNAPSHOTS = "portfolio_snapshots"
SNAPSHOT_INDEX = "portfolio_snapshot_index"
RETENTION_MONTHS = 3
RUN_DAY = dt.date(2025, 1, 1)
COPIES_AT_ONCE = 4


def typed_movements(credit_raw: DataFrame, surety_raw: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Distinct lines of both feeds as typed movement rows with country status."""
    credit = PF.credit_movement_rows(first_copy_per_file(credit_raw), ref_codes)
    surety = PF.surety_movement_rows(first_copy_per_file(surety_raw), ref_codes)
    return credit.unionByName(surety)


def _applies() -> Column:
    keyed = F.col("product_line").isNotNull() & F.col("policy").isNotNull()
    keyed = keyed & ((F.col("kind") == PF.CREDIT) | F.col("bond").isNotNull())
    return (F.col("status") == M.PENDING) & keyed


def applicable(movements: DataFrame) -> DataFrame:
    """Pending movements with a whole key (a NULL key part never matches a row)."""
    return movements.filter(_applies())


def mark_sent(movements: DataFrame) -> DataFrame:
    """The movements after a run that applied all applicable ones: these are sent.

    Every applicable movement has an outcome, so the outcomes need not be looked up.
    """
    return movements.withColumn("status", F.when(_applies(), F.lit(PF.SENT)).otherwise(F.col("status")))


def snapshot(store: TableStore, portfolio: DataFrame, day: dt.date) -> DataFrame:
    """Take the day's copy if none exists yet and mark copies older than the retention expired.

    Copies are partitions ``snapshot_date=<day>`` of one table; expiry is
    recorded in an index that readers follow (files are left for the
    storage's own lifecycle rules). Returns the index.
    """
    spark = store.spark
    index = store.read(SNAPSHOT_INDEX)
    taken = set()
    if index is not None:
        taken = {r[0] for r in index.select("snapshot_date").distinct().collect()}
    if day not in taken:
        portfolio.withColumn("snapshot_date", F.lit(day)).write.mode("append").partitionBy(
            "snapshot_date"
        ).parquet(store.path(SNAPSHOTS))
        rows = portfolio.count()
        new = spark.createDataFrame([(day, rows)], "snapshot_date date, portfolio_rows bigint")
        index = new if index is None else index.select("snapshot_date", "portfolio_rows").unionByName(new)
    cutoff = F.add_months(F.lit(day), -RETENTION_MONTHS)
    index = index.select("snapshot_date", "portfolio_rows").withColumn("expired", F.col("snapshot_date") < cutoff)
    return _write_index(store, index)


def _write_index(store: TableStore, index: DataFrame) -> DataFrame:
    rows = index.collect()
    spark = store.spark
    fixed = spark.createDataFrame(rows, "snapshot_date date, portfolio_rows bigint, expired boolean")
    fixed.write.mode("overwrite").parquet(store.path(SNAPSHOT_INDEX))
    return store.read(SNAPSHOT_INDEX)


VERSIONS = "portfolio_versions"


def current_portfolio(store: TableStore, before: str | None = None) -> DataFrame | None:
    """The latest published portfolio version, or None; with ``before``, the one that this version followed.

    Versions count in the order in which they were published, whatever their names.
    """
    index = store.read(VERSIONS)
    if index is None:
        return None
    if before is not None:
        known = index.filter(F.col("version") == before).agg(F.min("sequence")).first()[0]
        index = index if known is None else index.filter(F.col("sequence") < known)
    latest = index.orderBy(F.col("sequence").desc()).first()
    return None if latest is None else store.spark.read.parquet(latest["path"])


def publish_portfolio(store: TableStore, portfolio: DataFrame, version: str) -> DataFrame:
    """Write a new portfolio version to its own folder, then record it in the index.

    The index row is written last, so readers never see half a version. The same version again only
    comes from a rerun of the same files, which rewrites it whole and keeps its place in the order.
    """
    path = store.path(f"portfolio/version={version}")
    portfolio.write.mode("overwrite").parquet(path)
    index = store.read(VERSIONS)
    if index is None or index.filter(F.col("version") == version).isEmpty():
        last = -1 if index is None else index.agg(F.max("sequence")).first()[0]
        store.append(VERSIONS, store.spark.createDataFrame([(version, last + 1, path)], "version string, sequence bigint, path string"))
    return store.spark.read.parquet(path)


def run_movement_job(
    credit_raw: DataFrame,
    surety_raw: DataFrame,
    ref_codes: DataFrame,
    store: TableStore,
    day: dt.date,
    portfolio: DataFrame | None = None,
    version: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Process the movement files given; returns (portfolio, history, outcomes) as stored.

    ``version`` names the portfolio version this run publishes; the run starts
    from the latest version published before it, so rerunning the same files after
    a failure gives the same portfolio.
    """
    spark = store.spark
    started = dt.datetime.now()
    if portfolio is None:
        portfolio = current_portfolio(store, before=version)
    if portfolio is None:
        portfolio = PF.empty_portfolio(spark)
    batches = batch_names(credit_raw.select("batch_name").unionByName(surety_raw.select("batch_name")))
    try:
        _, history = at_once(
            spark,
            lambda: snapshot(store, portfolio, day),
            lambda: checkpointed(typed_movements(credit_raw, surety_raw, ref_codes)),
        )
        nxt, outcomes = PF.apply_movements(portfolio, applicable(history), cut=checkpointed)
        nxt, *_ = at_once(
            spark,
            lambda: publish_portfolio(store, nxt, version or f"{started:%Y%m%d%H%M%S%f}"),
            lambda: store.replace_batches(OUTCOMES, outcomes, batches),
            lambda: store.replace_batches(HISTORY, mark_sent(history), batches),
        )
        counts = history.groupBy("batch_name").agg(F.count(F.lit(1)).alias("distinct_lines"))
        ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "SUCCESS")
        return nxt, store.read(HISTORY), store.read(OUTCOMES)
    except Exception as exc:
        counts = spark.createDataFrame([(b, 0) for b in batches], "batch_name string, distinct_lines bigint")
        ledger.record(store, INTERFACE, counts, started, dt.datetime.now(), "FAILED", str(exc))
        raise


def _credit(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "credit_movements")


def _surety(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "surety_movements")


def _ref(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "ref_codes")


def stored_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PF.stored_rows(read_table(spark, tables_dir, "portfolio"))


def _apply(spark, tables_dir, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    return PF.apply_movements(stored_portfolio(spark, tables_dir), applicable(moves), cut=checkpointed)


def _moves(spark, tables_dir) -> DataFrame:
    return typed_movements(_credit(spark, tables_dir), _surety(spark, tables_dir), _ref(spark, tables_dir))


def whole_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored portfolio after every credit and bond movement, in order."""
    return _apply(spark, tables_dir, _moves(spark, tables_dir))[0]


def process_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored portfolio after processing every credit and surety movement file."""
    return _job(spark, tables_dir)[0]


def _credit_moves(spark, tables_dir) -> DataFrame:
    return PF.credit_movement_rows(first_copy_per_file(_credit(spark, tables_dir)), _ref(spark, tables_dir))


def _surety_moves(spark, tables_dir) -> DataFrame:
    return PF.surety_movement_rows(first_copy_per_file(_surety(spark, tables_dir)), _ref(spark, tables_dir))


def upsert_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit portfolio after applying every non-renewal credit movement."""
    moves = _credit_moves(spark, tables_dir).filter(~F.coalesce(F.col("movement_type") == PF.RENEWAL, F.lit(False)))
    portfolio, _ = _apply(spark, tables_dir, moves)
    return portfolio


def _rows_from(portfolio: DataFrame, moves: DataFrame, movement_type: int) -> DataFrame:
    src = moves.filter(F.col("movement_type") == movement_type).select(
        F.col("batch_name").alias("__b"), F.col("line_no").alias("__l")
    )
    cond = (portfolio["source_batch"] == src["__b"]) & (portfolio["source_line"] == src["__l"])
    return portfolio.join(src, cond, "left_semi")


def renew_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit portfolio rows last written by a renewal, after applying every credit movement."""
    moves = _credit_moves(spark, tables_dir)
    portfolio, _ = _apply(spark, tables_dir, moves)
    return _rows_from(portfolio, moves, PF.RENEWAL)


def upsert_surety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bond portfolio after applying every non-renewal bond movement."""
    moves = _surety_moves(spark, tables_dir).filter(~F.coalesce(F.col("movement_type") == PF.RENEWAL, F.lit(False)))
    portfolio, _ = _apply(spark, tables_dir, moves)
    return portfolio


def renew_surety(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every bond renewal after applying all bond movements in order."""
    moves = _surety_moves(spark, tables_dir)
    _portfolio, outcomes = _apply(spark, tables_dir, moves)
    ren = moves.filter(F.col("movement_type") == PF.RENEWAL).select("batch_name", "line_no", "policy_key", "broker_key")
    return ren.join(outcomes, ["batch_name", "line_no"], "left")


def inherit_special_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Special rates of every row that a movement adds to the stored portfolio."""
    return inherited_rates(stored_portfolio(spark, tables_dir), _moves(spark, tables_dir))


def shift_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pending transfers that modifications move, one row per move."""
    return moved_transfers(stored_portfolio(spark, tables_dir), _moves(spark, tables_dir))


def inherited_rates(portfolio: DataFrame, moves: DataFrame) -> DataFrame:
    """Special rates of every portfolio row that a movement adds to ``portfolio``, as they were when it was added.

    They come from the latest-expiring row of the same policy and broker; zero reads NULL.
    """
    _, outcomes = PF.apply_movements(portfolio, applicable(moves), cut=checkpointed)
    keys = moves.select("batch_name", "line_no", "policy_key", "broker_key")
    return keys.join(outcomes.filter("outcome in ('inserted', 'renewed')"), ["batch_name", "line_no"]).drop("moved_transfers")


def moved_transfers(portfolio: DataFrame, moves: DataFrame) -> DataFrame:
    """Pending transfers of ``portfolio`` moved by modifications that shorten a policy's expiry, one row per move."""
    _, outcomes = PF.apply_movements(portfolio, applicable(moves), cut=checkpointed)
    moved = outcomes.select("batch_name", "line_no", F.explode("moved_transfers").alias("t"))
    return moves.select("batch_name", "line_no", "policy_key").join(moved, ["batch_name", "line_no"]).select(
        "policy_key",
        "t.broker_key",
        "t.year",
        F.col("t.start_date").alias("old_start_date"),
        "t.new_start_date",
        F.col("batch_name").alias("moved_by_batch"),
        F.col("line_no").alias("moved_by_line"),
    )


def rank_renewal_brokers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brokers a renewal would carry per policy, code descending."""
    portfolio, _ = _apply(spark, tables_dir, _credit_moves(spark, tables_dir))
    return PF.rank_renewal_brokers(portfolio)


def reconcile(portfolio: DataFrame, history: DataFrame) -> DataFrame:
    """Rows per file in portfolio, surety history and credit history side by side; 0 when absent."""
    p = portfolio.groupBy(F.col("source_batch").alias("batch_name")).agg(F.count(F.lit(1)).alias("portfolio_rows"))
    s = history.filter(F.col("kind") == PF.SURETY).groupBy("batch_name").agg(F.count(F.lit(1)).alias("surety_rows"))
    c = history.filter(F.col("kind") == PF.CREDIT).groupBy("batch_name").agg(F.count(F.lit(1)).alias("credit_rows"))
    j = p.join(s, "batch_name", "full_outer").join(c, "batch_name", "full_outer")
    return j.select(
        "batch_name",
        *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in ("portfolio_rows", "surety_rows", "credit_rows")],
    )


def _job(spark, tables_dir):
    store = TableStore(spark, new_run_dir(spark, "movements"))
    feeds = _credit(spark, tables_dir), _surety(spark, tables_dir), _ref(spark, tables_dir)
    return run_movement_job(*feeds, store, RUN_DAY, stored_portfolio(spark, tables_dir))


def reconcile_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movement file: portfolio rows it last wrote, surety and credit history rows."""
    portfolio, history, _ = _job(spark, tables_dir)
    return reconcile(portfolio, history)


# Columns a movement must find in the portfolio to count as applied.
SURETY_APPLIED_KEY = ["policy", "bond", "effective_date", "expiry_date", "broker_key", "source_batch"]
CREDIT_APPLIED_KEY = ["policy", "effective_date", "expiry_date", "broker_code", "source_batch"]


def unapplied(history: DataFrame, portfolio: DataFrame, kind: str, batch: str | None = None) -> DataFrame:
    """Movements of a file (all files when ``batch`` is None) with no matching portfolio row.

    Movements that were never applied, such as those of an unknown country, are
    included. Credit matches on policy, effective and expiry date, broker code (without sub-code) and
    file; surety on policy, bond, dates, full broker code and file. Rows a
    later file overwrote also show up. Sorted by policy.
    """
    h = history.filter(F.col("kind") == kind)
    if batch is not None:
        h = h.filter(F.col("batch_name") == batch)
    h = h.withColumn("source_batch", F.col("batch_name"))
    p = portfolio.filter(F.col("kind") == kind)
    if kind == PF.CREDIT:
        h = h.withColumn("broker_code", F.substring("broker_key", 1, 4))
        p = p.withColumn("broker_code", F.substring("broker_key", 1, 4))
        key = CREDIT_APPLIED_KEY
    else:
        key = SURETY_APPLIED_KEY
    p = p.select(*[F.col(k).alias(f"__p_{k}") for k in key]).distinct()
    cond = F.lit(True)
    for k in key:
        cond = cond & (h[k] == p[f"__p_{k}"])
    out = h.join(p, cond, "left_anti")
    return out.select(
        "batch_name", "line_no", "product_line", "policy", "bond", "broker_key", "start_date", "end_date",
        "effective_date", "expiry_date", "movement_type",
    ).orderBy("policy", "batch_name", "line_no")


def unapplied_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    portfolio, history, _ = _job(spark, tables_dir)
    return unapplied(history, portfolio, PF.CREDIT)


def unapplied_surety(spark: SparkSession, tables_dir: str) -> DataFrame:
    portfolio, history, _ = _job(spark, tables_dir)
    return unapplied(history, portfolio, PF.SURETY)


def policy_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending credit movements and the credit portfolio they lead to, stacked in one shape."""
    moves = _credit_moves(spark, tables_dir)
    portfolio, _ = _apply(spark, tables_dir, moves)
    pending = applicable(moves).select(*PF.PORTFOLIO_COLUMNS).withColumn("row_source", F.lit("movement"))
    rows = portfolio.select(*PF.PORTFOLIO_COLUMNS).withColumn("row_source", F.lit("portfolio"))
    return pending.unionByName(rows)


def daily_copies(history: DataFrame, days: DataFrame) -> DataFrame:
    """The whole portfolio as each day in ``days`` (column ``snapshot_date``) found it before its first load."""
    span = days.agg(F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("last")).first()
    first = F.greatest(F.date_add("valid_from", 1), F.lit(span["first"]))
    last = F.least(F.col("valid_to"), F.lit(span["last"]))
    dated = history.filter(first <= last).withColumn("snapshot_date", F.explode(F.sequence(first, last)))
    return dated.join(days, "snapshot_date", "left_semi").select(*PF.PORTFOLIO_COLUMNS, "snapshot_date")


def write_copies(store: TableStore, history: DataFrame, days: DataFrame) -> None:
    """Store the copy of each day in ``days`` as a partition of the snapshot table.

    Each copy is filtered from the history and written where it is read, so that no row is shuffled
    or sorted. A few are written at once, as one alone may not keep all executors busy.
    """
    def write(day: dt.date) -> None:
        one = store.spark.range(1).select(F.lit(day).alias("snapshot_date"))
        path = partition_dir(store.path(SNAPSHOTS), "snapshot_date", f"{day}")
        daily_copies(history, one).drop("snapshot_date").write.parquet(path)

    with ThreadPoolExecutor(COPIES_AT_ONCE) as pool:
        list(pool.map(write, [r[0] for r in days.select("snapshot_date").collect()]))


def row_counts(history: DataFrame, days: DataFrame) -> DataFrame:
    """``portfolio_rows`` at the start of each day in ``days``, as a running sum of the rows that were new since the day before.

    Rows are never removed from the portfolio, so no copy has to be built to be counted.
    """
    new = history.filter("is_new").groupBy("valid_from").agg(F.count("*").alias("new"))
    events = days.select("snapshot_date", F.lit(0).alias("new"), F.lit(True).alias("asked")).unionByName(
        new.select(F.date_add("valid_from", 1).alias("snapshot_date"), "new", F.lit(False).alias("asked"))
    )
    # At most two rows per day; rows that were there from the start have no date and sort first.
    so_far = F.sum("new").over(Window.orderBy(F.asc_nulls_first("snapshot_date")))
    counted = events.withColumn("portfolio_rows", so_far).filter("asked")
    return counted.select("snapshot_date", F.col("portfolio_rows").cast("bigint").alias("portfolio_rows"))


def snapshot_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of the daily portfolio copies over all movement files: day, rows, expired.

    A day's copy is the portfolio before that day's first load. Copies older than three
    months on the last day are expired: they are counted, but not built or stored.
    """
    store = TableStore(spark, new_run_dir(spark, "snapshots"))
    moves = checkpointed(_moves(spark, tables_dir))
    days = moves.select(file_date("batch_name").alias("snapshot_date")).filter("snapshot_date is not null").distinct()
    newest = days.agg(F.max("snapshot_date")).first()[0]
    days = checkpointed(days.withColumn("expired", F.col("snapshot_date") < F.add_months(F.lit(newest), -RETENTION_MONTHS)))
    history = checkpointed(PF.portfolio_history(stored_portfolio(spark, tables_dir), applicable(moves)))
    write_copies(store, history, days.filter("not expired"))
    return row_counts(history, days).join(days, "snapshot_date")


def portfolio_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of unchanged brokers of every stored policy and bond, with their total share."""
    return PF.coverage(read_table(spark, tables_dir, "portfolio"))
