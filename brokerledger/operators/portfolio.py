"""The effective-dated broker portfolio and the movements that change it.

The portfolio says which broker holds which policy (credit) or bond (surety),
for which policy year, from when to when and with what share. Movements
arrive in daily files and change it in file order; each movement only looks
at rows of its own policy, so policies are independent of each other.

That makes the job one fold per policy: a policy's stored rows and its pending
movements, in (file, line) order, meet in one row, and ``aggregate`` applies one
movement after another to the array of stored rows. The plan has the same few joins
and groupings however many movements a policy has. Policies without a movement pass by.

Rules of a credit movement, by type:

* not a renewal (types 1, 3, 5): a row *exists* when broker, start and
  effective date match (for type 3 an unchanged expiry may stand in for the
  effective date). If it exists, the rows that also match the policy year
  are updated; otherwise a row is inserted with special rates inherited from
  the broker's latest-expiring row of the policy. Both write share, interval,
  expiry, an empty holder name, the file as source, and ``active`` = 0 for a
  zero-length interval, else 1. An existence test looser than the update can
  change nothing: such a movement's outcome is ``no_effect``.
* type 3 also, first: when the stored expiry of the broker's row for the same
  year and start is later than the new expiry, every pending transfer
  (``active`` = 2) of the policy starts (and takes effect) the day after the
  new expiry.
* renewal (type 2): the source rows are the pending transfers of the latest
  stored year if there are any, else its active rows. Each source broker is
  treated separately: a transfer row moves to the new year and becomes
  active; a broker that already has a row in the new year has that row
  updated; any other broker gets a new-year row with the movement's share
  and rates inherited from the movement's broker. The interval is the stored
  one when it starts later than the movement's, else the movement's. A
  renewal of a policy with no rows has no effect.

Surety rows have the same shape with the bond in place of the year: start =
issue = effective date, end = expiry (open ends closed at 2200-01-01),
share 100, year 0, always active, holder name kept. A movement changes rows of its own
bond and host bond (a stored row without host bond matches any), but a new row inherits
the special rates of its broker's latest-expiring row on any bond of the policy. A bond
renewal carries the brokers of the rows that already have its dates: of the bond's pending
transfers if it has any, else of its active rows. Each such row is renewed with its own
broker; without one the renewal has no effect.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P
from brokerledger.operators import movements as M

CREDIT, SURETY = "credit", "surety"
RENEWAL, MODIFICATION = 2, 3
ZERO_LENGTH, ACTIVE, TRANSFER = 0, 1, 2
SENT = "ENVIADO"

PORTFOLIO_COLUMNS = [
    "policy_key",
    "kind",
    "product_line",
    "policy",
    "bond",
    "host_bond",
    "year",
    "issue_date",
    "effective_date",
    "expiry_date",
    "broker_key",
    "share",
    "start_date",
    "end_date",
    "special_issue_rate",
    "special_renewal_rate",
    "holder_name",
    "country_id",
    "active",
    "source_batch",
    "source_line",
]

PORTFOLIO_SCHEMA = (
    "policy_key string, kind string, product_line string, policy string, bond decimal(30,0), "
    "host_bond decimal(30,0), year int, issue_date date, effective_date date, expiry_date date, "
    "broker_key string, share decimal(30,3), start_date date, end_date date, "
    "special_issue_rate decimal(30,3), special_renewal_rate decimal(30,3), holder_name string, "
    "country_id int, active int, source_batch string, source_line bigint"
)

ROW_TYPES = dict(part.strip().split(" ", 1) for part in PORTFOLIO_SCHEMA.replace("(30,", "(30#").split(","))
ROW_TYPES = {name: kind.replace("#", ",") for name, kind in ROW_TYPES.items()}

MOVEMENT_COLUMNS = PORTFOLIO_COLUMNS + ["batch_name", "line_no", "movement_type", "status"]

# What is kept of every applied movement: its effect, the special rates a new row took
# over, and the pending transfers it moved, as they were before.
OUTCOME_TYPES = {
    "batch_name": "string",
    "line_no": "bigint",
    "outcome": "string",
    "special_issue_rate": "decimal(30,3)",
    "special_renewal_rate": "decimal(30,3)",
    "moved_transfers": "array<struct<broker_key:string,year:int,start_date:date,new_start_date:date>>",
}


def policy_key(kind: str, product_line: Column, policy: Column) -> Column:
    """One text key per policy, the unit whose movements depend on each other."""
    return F.concat_ws("|", F.lit(kind), product_line, policy)


def stored_rows(table: DataFrame) -> DataFrame:
    """The stored portfolio table as portfolio rows; what it doesn't hold (host bond, holder, country, file) is NULL."""
    kind = F.when(F.col("kind") == "CREDITO", F.lit(CREDIT)).otherwise(F.lit(SURETY))
    rows = table.withColumns({
        "policy_key": F.concat_ws("|", kind, "product_line", "policy"),
        "bond": F.when(kind == SURETY, F.col("bond").try_cast("decimal(30,0)")),
        "kind": kind,
    })
    return rows.select(*[
        (F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name) for name, kind in ROW_TYPES.items()
    ])


def credit_movement_rows(raw: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Typed credit movements in portfolio shape, with type, status, file and line.

    Movements bring no special rates: a new row inherits them from an earlier row of
    its broker, or has none (see ``inherit_rates``).
    """
    typed = M.country_status(raw, ref_codes).select(
        "batch_name",
        "line_no",
        *M.credit_columns(),
        *M.interval_columns(),
        "status",
    )
    return typed.select(
        policy_key(CREDIT, F.col("product_line"), F.col("policy")).alias("policy_key"),
        F.lit(CREDIT).alias("kind"),
        "product_line",
        "policy",
        F.lit(None).cast("decimal(30,0)").alias("bond"),
        F.lit(None).cast("decimal(30,0)").alias("host_bond"),
        "year",
        "issue_date",
        "effective_date",
        "expiry_date",
        "broker_key",
        "share",
        "start_date",
        "end_date",
        F.lit(None).cast("decimal(30,3)").alias("special_issue_rate"),
        F.lit(None).cast("decimal(30,3)").alias("special_renewal_rate"),
        F.lit("").alias("holder_name"),
        "country_id",
        F.when(F.col("start_date") == F.col("end_date"), F.lit(ZERO_LENGTH)).otherwise(F.lit(ACTIVE)).alias("active"),
        F.col("batch_name").alias("source_batch"),
        F.col("line_no").alias("source_line"),
        "batch_name",
        "line_no",
        "movement_type",
        "status",
    )


def surety_movement_rows(raw: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Typed bond movements in portfolio shape (year 0, share 100, always active)."""
    t = M.type_surety_movements(
        M.country_status(raw, ref_codes),
        keep=[F.col("idmodalidad").alias("product_line"), P.guarded_int("idpais").alias("country_id"), "status"],
    )
    policy = F.col("policy").cast("string")
    return t.select(
        policy_key(SURETY, F.col("product_line"), policy).alias("policy_key"),
        F.lit(SURETY).alias("kind"),
        "product_line",
        policy.alias("policy"),
        F.col("bond").cast("decimal(30,0)"),
        F.col("host_bond").cast("decimal(30,0)"),
        F.lit(0).alias("year"),
        F.col("effective_date").alias("issue_date"),
        "effective_date",
        F.col("end_date").alias("expiry_date"),
        "broker_key",
        F.lit(100).cast("decimal(30,3)").alias("share"),
        F.col("effective_date").alias("start_date"),
        "end_date",
        F.lit(None).cast("decimal(30,3)").alias("special_issue_rate"),
        F.lit(None).cast("decimal(30,3)").alias("special_renewal_rate"),
        "holder_name",
        "country_id",
        F.lit(ACTIVE).alias("active"),
        F.col("batch_name").alias("source_batch"),
        F.col("line_no").alias("source_line"),
        "batch_name",
        "line_no",
        "movement_type",
        "status",
    )


def _eq(a: Column, b: Column) -> Column:
    """Plain equality made NULL-false, as the movement rules compare."""
    return F.coalesce(a == b, F.lit(False))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _row(source: Column, values: dict[str, Column] | None = None, changed: Column | None = None) -> Column:
    """A portfolio row from ``source``, with ``values`` in place of its own, where ``changed`` holds if given."""
    columns = []
    for name, kind in ROW_TYPES.items():
        value = source[name]
        if values and name in values:
            value = values[name] if changed is None else F.when(changed, values[name]).otherwise(value)
        columns.append(value.cast(kind).alias(name))
    return F.struct(*columns)


def _active(start: Column, end: Column) -> Column:
    return F.when(_eq(start, end), F.lit(ZERO_LENGTH)).otherwise(F.lit(ACTIVE))


def _rates(rows: Column, broker: Column) -> Column:
    """The two special rates of the broker's latest-expiring row; zero reads NULL.

    Of rows that expire on one day, the one that starts and was written last counts.
    """
    mine = F.transform(
        F.filter(rows, lambda r: _eq(r["broker_key"], broker)),
        lambda r: F.struct(
            r["expiry_date"], r["start_date"], r["source_batch"], r["source_line"],
            F.nullif(r["special_issue_rate"], F.lit(0)).alias("issue"),
            F.nullif(r["special_renewal_rate"], F.lit(0)).alias("renewal"),
        ),
    )
    return F.array_max(mine)


def _outcome(m: Column, outcome: Column, rates: Column | None = None, moved: Column | None = None) -> Column:
    values = {
        "batch_name": m["batch_name"],
        "line_no": m["line_no"],
        "outcome": outcome,
        "special_issue_rate": F.lit(None) if rates is None else rates["issue"],
        "special_renewal_rate": F.lit(None) if rates is None else rates["renewal"],
        "moved_transfers": F.lit(None) if moved is None else moved,
    }
    return F.struct(*[values[name].cast(kind).alias(name) for name, kind in OUTCOME_TYPES.items()])


def _result(rows: Column, outcome: Column) -> Column:
    return F.struct(rows.alias("rows"), outcome.alias("outcome"))


def _upserted(rows: Column, m: Column, mine: Callable, stands: Callable, updated: Callable, ends: Callable, values: dict) -> Column:
    """The rows after a movement that is no renewal, and its outcome.

    Of the rows that are ``mine`` to change, ``stands`` says which make the movement an update,
    ``updated`` which take its values, and ``ends`` whose expiry it may cut short.
    """
    same = lambda r: mine(r) & _eq(r["broker_key"], m["broker_key"]) & _eq(r["start_date"], m["start_date"])
    stored_end = F.array_max(F.transform(F.filter(rows, lambda r: same(r) & ends(r)), lambda r: r["expiry_date"]))
    facts = F.struct(
        F.exists(rows, lambda r: same(r) & stands(r)).alias("exists"),
        F.exists(rows, lambda r: same(r) & updated(r)).alias("updates"),
        ((m["movement_type"] == MODIFICATION) & F.coalesce(stored_end > m["expiry_date"], F.lit(False))).alias("cut"),
        _rates(rows, m["broker_key"]).alias("rates"),
    )
    next_day = F.date_add(m["expiry_date"], 1)
    waits = lambda r: mine(r) & (r["active"] == TRANSFER)

    def result(f: Column) -> Column:
        def change(r: Column) -> Column:
            shifted = f["cut"] & waits(r)
            days = {name: F.when(shifted, next_day).otherwise(r[name]) for name in ("start_date", "effective_date")}
            written = {name: F.when(f["exists"] & same(r) & updated(r), value).otherwise(r[name]) for name, value in values.items()}
            return _row(r, written | days)

        kept = F.when((f["exists"] & f["updates"]) | f["cut"], F.transform(rows, change)).otherwise(rows)
        new = _row(m, {"special_issue_rate": f["rates"]["issue"], "special_renewal_rate": f["rates"]["renewal"]})
        moved = F.transform(
            F.filter(rows, waits),
            lambda r: F.struct(r["broker_key"], r["year"], r["start_date"], next_day.alias("new_start_date")),
        )
        outcome = F.when(~f["exists"], "inserted").when(f["updates"], "updated").otherwise("no_effect")
        rates = F.when(~f["exists"], f["rates"])
        return _result(F.when(f["exists"], kept).otherwise(F.concat(kept, F.array(new))), _outcome(m, outcome, rates, F.when(f["cut"], moved)))

    return _with(facts, result)


def _source(m: Column) -> dict[str, Column]:
    return {"source_batch": m["batch_name"], "source_line": m["line_no"]}


def upsert_credit(rows: Column, m: Column) -> Column:
    """Apply a credit movement that is no renewal."""
    in_force = lambda r: _eq(r["effective_date"], m["effective_date"])
    in_year = lambda r: _eq(r["year"], m["year"])
    stands = lambda r: in_force(r) | ((m["movement_type"] == MODIFICATION) & _eq(r["expiry_date"], m["expiry_date"]))
    values = {name: m[name] for name in ("share", "end_date", "expiry_date", "issue_date", "country_id")}
    values |= _source(m) | {"holder_name": F.lit(""), "active": _active(m["start_date"], m["end_date"])}
    return _upserted(rows, m, lambda r: F.lit(True), stands, lambda r: in_force(r) & in_year(r), in_year, values)


def _same_bond(m: Column) -> Callable[[Column], Column]:
    return lambda r: _eq(r["bond"], m["bond"]) & (r["host_bond"].isNull() | _eq(r["host_bond"], m["host_bond"]))


def _bond_values(m: Column) -> dict[str, Column]:
    values = {name: m[name] for name in ("end_date", "expiry_date", "issue_date", "host_bond", "holder_name", "country_id")}
    return values | _source(m) | {"active": F.lit(ACTIVE)}


def upsert_surety(rows: Column, m: Column) -> Column:
    """Apply a bond movement that is no renewal."""
    every = lambda r: F.lit(True)
    stands = lambda r: _eq(r["effective_date"], m["effective_date"]) | (
        (m["movement_type"] == MODIFICATION) & _eq(r["expiry_date"], m["expiry_date"])
    )
    return _upserted(rows, m, _same_bond(m), stands, every, every, _bond_values(m))


def renew_surety(rows: Column, m: Column) -> Column:
    """Renew the bond's rows that already have the movement's dates, each with its own broker."""
    bond = _same_bond(m)
    wanted = F.when(F.exists(rows, lambda r: bond(r) & (r["active"] == TRANSFER)), TRANSFER).otherwise(ACTIVE)
    dated = lambda r: _eq(r["start_date"], m["start_date"]) & _eq(r["effective_date"], m["effective_date"])

    def result(active: Column) -> Column:
        carried = lambda r: bond(r) & dated(r) & (r["active"] == active)
        outcome = F.when(F.exists(rows, carried), "updated").otherwise("no_effect")
        return _result(F.transform(rows, lambda r: _row(r, _bond_values(m), carried(r))), _outcome(m, outcome))

    return _with(wanted, result)


def renew_credit(rows: Column, m: Column) -> Column:
    """Carry the brokers of the latest year into the movement's year, or activate their pending transfers."""
    year = F.array_max(F.transform(rows, lambda r: r["year"]))
    facts = _with(
        year,
        lambda y: F.struct(
            y.alias("year"),
            F.exists(rows, lambda r: _eq(r["year"], y) & (r["active"] == TRANSFER)).alias("transfers"),
            _rates(rows, m["broker_key"]).alias("rates"),
            F.transform(
                F.filter(rows, lambda r: _eq(r["year"], m["year"]) & (r["active"] != TRANSFER)), lambda r: r["broker_key"]
            ).alias("renewed"),
        ),
    )

    def result(f: Column) -> Column:
        wanted = F.when(f["transfers"], TRANSFER).otherwise(ACTIVE)
        source = lambda r: _eq(r["year"], f["year"]) & (r["active"] == wanted)
        held = lambda r: F.coalesce(F.array_contains(f["renewed"], r["broker_key"]), F.lit(False))
        carried = F.transform(F.filter(rows, lambda r: source(r) & ~f["transfers"] & held(r)), lambda r: r["broker_key"])

        def interval(r: Column) -> dict[str, Column]:
            later = F.coalesce(r["start_date"] > m["start_date"], F.lit(False))
            start, end = (F.when(later, r[name]).otherwise(m[name]) for name in ("start_date", "end_date"))
            dates = {name: m[name] for name in ("year", "effective_date", "expiry_date", "issue_date")}
            return dates | _source(m) | {"start_date": start, "end_date": end, "active": _active(start, end), "holder_name": F.lit("")}

        updated = {name: m[name] for name in ("share", "end_date", "expiry_date", "issue_date")}
        updated |= _source(m) | {"holder_name": F.lit(""), "active": _active(m["start_date"], m["end_date"])}

        def change(r: Column) -> Column:
            own = F.coalesce(F.array_contains(carried, r["broker_key"]), F.lit(False))
            for name in ("start_date", "effective_date", "year"):
                own = own & _eq(r[name], m[name])
            moves = f["transfers"] & source(r)
            return F.when(moves, _row(r, interval(r))).when(own, _row(r, updated)).otherwise(_row(r))

        fresh = F.filter(rows, lambda r: source(r) & ~f["transfers"] & ~held(r))
        rates = {"special_issue_rate": f["rates"]["issue"], "special_renewal_rate": f["rates"]["renewal"]}
        added = F.transform(fresh, lambda r: _row(r, interval(r) | rates | {"share": m["share"], "country_id": m["country_id"]}))
        outcome = F.when(F.exists(rows, source), "renewed").otherwise("no_effect")
        return _result(F.concat(F.transform(rows, change), added), _outcome(m, outcome, F.when(F.size(fresh) > 0, f["rates"])))

    return _with(facts, result)


def apply_movement(rows: Column, m: Column) -> Column:
    """A policy's rows after one movement, and the movement's outcome."""
    renewal = _eq(m["movement_type"], F.lit(RENEWAL))
    return (
        F.when((m["kind"] == SURETY) & renewal, renew_surety(rows, m))
        .when(m["kind"] == SURETY, upsert_surety(rows, m))
        .when(renewal, renew_credit(rows, m))
        .otherwise(upsert_credit(rows, m))
    )


def rank_renewal_brokers(portfolio: DataFrame) -> DataFrame:
    """Brokers a renewal would carry: latest year's transfers, else its active rows, code descending."""
    latest = portfolio.groupBy("policy_key").agg(F.max("year").alias("__y"))
    r = portfolio.join(latest, "policy_key")
    has_t = r.groupBy("policy_key").agg(
        F.max(((F.col("year") == F.col("__y")) & (F.col("active") == TRANSFER)).cast("int")).alias("__has_t")
    )
    r = r.join(has_t, "policy_key")
    wanted = F.when(F.col("__has_t") == 1, F.lit(TRANSFER)).otherwise(F.lit(ACTIVE))
    src = r.filter(_eq(F.col("year"), F.col("__y")) & (F.col("active") == wanted))
    src = src.select("policy_key", "product_line", "policy", F.col("__y").alias("latest_year"), "broker_key", "active").distinct()
    return src.withColumn("rank", F.row_number().over(Window.partitionBy("policy_key").orderBy(F.col("broker_key").desc())))


def empty_portfolio(spark) -> DataFrame:
    return spark.createDataFrame([], PORTFOLIO_SCHEMA)


ROW_LIST = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in ROW_TYPES.items())}>>"
OUTCOME_LIST = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in OUTCOME_TYPES.items())}>>"


def fold(portfolio: DataFrame, pending: DataFrame, history: bool = False) -> DataFrame:
    """One row per policy with a movement: its ``rows`` after all of them and one of the ``outcomes`` per movement.

    ``pending`` holds movement rows (portfolio shape plus file, line, type and status)
    that passed the country check. With ``history``, ``written`` lists every row that a movement
    added or changed, with the ``place`` it keeps among the policy's rows; the stored rows come first, without a file.
    """
    stored = portfolio.groupBy("policy_key").agg(F.sort_array(F.collect_list(_row_of_columns())).alias("stored"))
    in_order = F.struct(F.col("batch_name").alias("file"), F.col("line_no").alias("line"), F.struct(*MOVEMENT_COLUMNS).alias("m"))
    moves = pending.groupBy("policy_key").agg(F.sort_array(F.collect_list(in_order)).alias("moves"))
    state = _applied_in_order(portfolio.sparkSession, history)
    return moves.join(stored, "policy_key", "left").select("policy_key", state.alias("state"))


@lru_cache(maxsize=4)
def _applied_in_order(spark: SparkSession, history: bool) -> Column:
    """The state of a policy after its ``moves``, applied one after another to its ``stored`` rows.

    The expression is long and the same for all files, so a session that applies file after file writes it once.
    """
    start = F.coalesce("stored", F.array().cast(ROW_LIST))

    def versions(batch: Column, rows: Column, before: Column | None = None) -> Column:
        placed = F.transform(rows, lambda r, i: F.struct(batch.cast("string").alias("batch_name"), i.alias("place"), r.alias("row")))
        if before is None:
            return placed
        return F.filter(placed, lambda v: (v["place"] >= F.size(before)) | ~v["row"].eqNullSafe(F.get(before, v["place"])))

    def step(state: Column, move: Column) -> Column:
        def added(result: Column) -> Column:
            columns = [result["rows"].alias("rows"), F.concat(state["outcomes"], F.array(result["outcome"])).alias("outcomes")]
            if history:
                new = versions(move["m"]["batch_name"], result["rows"], state["rows"])
                columns.append(F.concat(state["written"], new).alias("written"))
            return F.struct(*columns)

        return _with(apply_movement(state["rows"], move["m"]), added)

    first = [start.alias("rows"), F.array().cast(OUTCOME_LIST).alias("outcomes")]
    if history:
        first.append(versions(F.lit(None), start).alias("written"))
    return F.aggregate("moves", F.struct(*first), step)


def _row_of_columns() -> Column:
    return F.struct(*[F.col(name).cast(kind).alias(name) for name, kind in ROW_TYPES.items()])


def apply_movements(portfolio: DataFrame, pending: DataFrame, cut=None) -> tuple[DataFrame, DataFrame]:
    """The portfolio after all pending movements, and one outcome per movement.

    ``cut`` stores a DataFrame and returns it read back, so that both results come from one run of the fold.
    """
    folded = fold(portfolio, pending)
    folded = cut(folded) if cut is not None else folded
    untouched = portfolio.join(folded.select("policy_key"), "policy_key", "left_anti").select(_row_of_columns().alias("r"))
    changed = folded.select(F.explode("state.rows").alias("r"))
    return untouched.unionByName(changed).select("r.*"), folded.select(F.explode("state.outcomes").alias("o")).select("o.*")


def portfolio_history(portfolio: DataFrame, pending: DataFrame) -> DataFrame:
    """Every version of every portfolio row, with the file dates ``valid_from`` and ``valid_to`` between which it held.

    The state a day starts with has ``valid_from`` before that day and ``valid_to`` on it or later. A
    missing date is an open end. ``is_new`` marks the first version of a row. Files without a date in
    their name count with the file before them.
    """
    written = fold(portfolio, pending, history=True).select("policy_key", F.posexplode("state.written").alias("n", "v"))
    placed = written.select("policy_key", "n", "v.*")
    so_far = Window.partitionBy("policy_key").orderBy("n")
    dated = placed.withColumn("valid_from", F.last(P.file_date("batch_name"), True).over(so_far))
    versions = Window.partitionBy("policy_key", "place").orderBy("n")
    dated = dated.withColumns({"valid_to": F.lead("valid_from").over(versions), "is_new": F.row_number().over(versions) == 1})
    untouched = portfolio.join(pending.select("policy_key").distinct(), "policy_key", "left_anti").select(
        _row_of_columns().alias("row"), F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_new")
    )
    return dated.select(*untouched.columns).unionByName(untouched).select("row.*", "valid_from", "valid_to", "is_new")


def coverage(portfolio: DataFrame) -> DataFrame:
    """Who brokers each policy or bond on which days: the longest runs of days with the same brokers and shares.

    A row covers all days from its start to its end. On a day on which several rows of a broker
    do, its largest share counts. Days without a broker between covered days make runs as well.
    """
    unit = ["product_line", "policy", "bond"]
    real = portfolio.filter(
        (F.col("active") == ACTIVE) & ~F.col("broker_key").startswith("0000") & (F.col("start_date") <= F.col("end_date"))
    ).select(*unit, "broker_key", "share", "start_date", F.date_add("end_date", 1).alias("after"))
    rows = real.groupBy(*unit, "broker_key", "start_date", "after").agg(F.max("share").alias("share"))
    in_order = Window.partitionBy(*unit).orderBy("from_date")
    # Brokers can only change where a row starts or has ended.
    edges = rows.select(*unit, F.explode(F.array("start_date", "after")).alias("from_date")).distinct()
    spans = edges.withColumn("next", F.lead("from_date").over(in_order)).filter("next is not null")
    held = [spans[c].eqNullSafe(rows[c]) for c in unit] + [rows["start_date"] <= spans["from_date"], rows["after"] > spans["from_date"]]
    shares = spans.join(rows, held, "left").groupBy(*[spans[c] for c in unit], "from_date", "next", "broker_key").agg(F.max("share").alias("share"))
    who = F.sort_array(F.collect_list(F.when(F.col("broker_key").isNotNull(), F.struct("broker_key", "share"))))
    days = shares.groupBy(*unit, "from_date", "next").agg(who.alias("who"))
    changed = ~F.coalesce(F.lag("who").over(in_order) == F.col("who"), F.lit(False))
    runs = days.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(in_order))
    found = runs.groupBy(*unit, "run").agg(F.min("from_date").alias("from_date"), F.max("next").alias("next"), F.first("who").alias("who"))
    total = F.aggregate("who", F.lit(0).cast("decimal(38,3)"), lambda a, b: (a + b["share"]).cast("decimal(38,3)"))
    return found.select(
        *unit, "from_date", F.date_sub("next", 1).alias("to_date"), F.array_join("who.broker_key", ",").alias("brokers"), total.alias("total_share")
    )
