"""Premium-receipt flow: validation, first loads, orders, classification, release.

Receipt movement files arrive daily. Each row is validated (required fields,
date characters, number characters, then real dates and numbers); valid rows
are loaded unless an earlier file already loaded the same history key. Loaded
rows are collapsed per receipt movement, the latest state of each receipt is
found, and each movement is classified into a transaction kind. A collection
that arrives before its issue is parked until a later (or the same) file
brings the issue, which releases it.

All file-order logic is written as set operations over all files at once:
the first file that loaded a key is a minimum per key, and the file that
releases a parked collection is found on the distinct (key, file) pairs, so
no work depends on replaying files one by one and no key's rows are sorted in
a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P

RECEIPT_FIELDS = [
    "fecha_datos",
    "cod_operacion",
    "num_recibo",
    "tipo_mvto",
    "desc_mvto",
    "num_mvto",
    "fecha_mvto",
    "tipo_recibo",
    "desc_tipo_recibo",
    "fecha_efecto_anualidad",
    "fecha_situacion",
    "fecha_pago",
    "fecha_cobro",
    "fecha_emision",
    "importe_total_recibo",
    "importe_cobrado",
    "ind_fraccion",
    "situacion_recibo",
    "desc_situacion_recibo",
    "iddivisa",
    "idcompania",
    "idpais",
    "num_periodo",
    "id_formapago",
    "tipo_cambio",
    "idfiscal_asegurado",
    "nombre_empresa",
    "cod_riesgo",
    "cod_gravamen",
    "importe_mvto_riesgo",
    "cod_aval",
    "cod_garantia",
    "num_recibo_real",
]

# Validation rules of a receipt row, applied in this order.
REQUIRED_FIELDS = [
    "fecha_datos",
    "cod_operacion",
    "num_recibo",
    "tipo_mvto",
    "fecha_mvto",
    "tipo_recibo",
    "importe_cobrado",
    "situacion_recibo",
    "iddivisa",
    "num_periodo",
    "cod_riesgo",
    "importe_mvto_riesgo",
]
DATE_FIELDS = [
    "fecha_datos",
    "fecha_mvto",
    "fecha_efecto_anualidad",
    "fecha_situacion",
    "fecha_pago",
    "fecha_cobro",
    "fecha_emision",
]
# Amount fields whose leading spaces are removed and comma turned to point.
NORMALISED_NUMBER_FIELDS = ["importe_total_recibo", "importe_cobrado", "tipo_cambio", "importe_mvto_riesgo"]
UNSIGNED_NUMBER_FIELDS = [
    "num_recibo",
    "tipo_mvto",
    "num_mvto",
    "tipo_recibo",
    "situacion_recibo",
    "iddivisa",
    "idpais",
    "num_periodo",
    "id_formapago",
    "cod_riesgo",
    "cod_gravamen",
    "cod_aval",
    "tipo_cambio",
]
SIGNED_NUMBER_FIELDS = ["importe_total_recibo", "importe_cobrado", "importe_mvto_riesgo", "num_recibo_real"]

# Key of the receipt history: a row is loaded once per key.
HISTORY_KEY = [
    "cod_operacion",
    "cod_aval",
    "num_recibo",
    "num_mvto",
    "cod_gravamen",
    "cod_riesgo",
    "tipo_mvto",
]

# (movement type, situation) -> transaction kind; anything else makes no transaction.
RECEIPT_RULES = [
    (15, 22, "E_RELEASE"),
    (15, 21, "E"),
    (21, 21, "E"),
    (51, 21, "E"),
    (70, 21, "E"),
    (13, 22, "C"),
    (16, 24, "CP"),
    (12, 23, "AE"),
    (53, 23, "AE"),
    (55, 23, "AE"),
    (62, 11, "AE"),
    (60, 21, "AC"),
    (13, 12, "PARKED"),
]
NO_TRANSACTION = "NONE"
PARKED_PAIR = (13, 12)
RELEASING_PAIR = (15, 22)

# What the release of parked collections reads of a loaded row.
RELEASE_FIELDS = [
    "batch_name", "line_no", "cod_operacion", "cod_riesgo", "tipo_mvto", "situacion_recibo", "cod_aval", "num_recibo", "num_mvto",
]

# Days of the calendar as yyyyMMdd, or nothing, each followed by a semicolon.
_EVERY_YEAR = (
    "(?:(?:0[13578]|1[02])(?:0[1-9]|[12][0-9]|3[01])|(?:0[469]|11)(?:0[1-9]|[12][0-9]|30)|02(?:0[1-9]|1[0-9]|2[0-8]))"
)
_LEAP_YEAR = "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_DATE_TEXTS = f"^(?:(?:[0-9]{{4}}{_EVERY_YEAR}|{_LEAP_YEAR}0229)?+;)*+$"

# Decimal numbers, each followed by a semicolon.
_DECIMAL_TEXTS = r"^(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++);)*+$"


def quarantine_receipts(raw: DataFrame) -> DataFrame:
    """Every receipt row with its rejection ``reason`` (NULL for valid rows).

    The raw fields are kept. The number rules run on the amount fields with
    leading spaces removed and the comma turned to a point; those normalised
    texts are added as ``checked_<field>``. Everything is one projection over
    the scan, so validation costs no shuffle.
    """
    normalised = {
        f"checked_{c}": F.translate(F.ltrim(c), ",", ".")
        for c in NORMALISED_NUMBER_FIELDS
    }
    tagged = raw.withColumns(normalised)
    view = {c: F.col(f"checked_{c}") for c in NORMALISED_NUMBER_FIELDS}
    return tagged.withColumn("reason", _reason_on(view))


def _reason_on(overrides: dict[str, Column]) -> Column:
    """First failing rule: ``required``, ``date``, ``number``, ``cast``; NULL when valid.

    Each rule is one search over all its fields. Rules written out field by field make generated code
    that is too long for the JVM to compile, and then every row is checked by its interpreter.
    """
    def c(name: str) -> Column:
        return overrides.get(name, F.col(name))

    # The search for a blank field is NULL if it finds none but some field is missing.
    required = F.coalesce(F.array_contains(F.array(*[F.trim(c(x)) for x in REQUIRED_FIELDS]), ""), F.lit(True))
    # NULL fields are left out.
    joined = lambda sep, names: F.concat_ws(sep, *[c(x) for x in names], F.lit(""))
    date_chars = joined("", DATE_FIELDS).rlike("[^0-9]")
    number_chars = joined("", UNSIGNED_NUMBER_FIELDS).rlike("[^0-9.]") | joined("", SIGNED_NUMBER_FIELDS).rlike("[^0-9.-]")
    # No field that passed the character rules holds a semicolon.
    bad_date = ~joined(";", DATE_FIELDS).rlike(_DATE_TEXTS)
    bad_number = ~joined(";", dict.fromkeys(UNSIGNED_NUMBER_FIELDS + SIGNED_NUMBER_FIELDS)).rlike(_DECIMAL_TEXTS)
    return (
        F.when(required, F.lit("required"))
        .when(date_chars, F.lit("date"))
        .when(number_chars, F.lit("number"))
        .when(bad_date | bad_number, F.lit("cast"))
    )


def valid_receipts(raw: DataFrame) -> DataFrame:
    """Rows that pass every rule, with their raw fields."""
    return quarantine_receipts(raw).filter(F.col("reason").isNull()).select(*raw.columns)


def receipt_rejects(raw: DataFrame) -> DataFrame:
    """Rejected rows with their reason; amount fields as checked (normalised)."""
    q = quarantine_receipts(raw).filter(F.col("reason").isNotNull())
    return q.select(
        *[F.col(f"checked_{c}").alias(c) if c in NORMALISED_NUMBER_FIELDS else F.col(c) for c in raw.columns],
        "reason",
    )


def first_copy_per_file(valid: DataFrame) -> DataFrame:
    """Exact repeated rows of one file (all fields but the line) counted once, lowest line kept."""
    fields = [c for c in valid.columns if c not in ("line_no",)]
    return valid.groupBy(*fields).agg(F.min("line_no").alias("line_no")).select(*valid.columns)


def line_digest(df: DataFrame) -> Column:
    """SHA-256 of all fields of a row but its line number: equal for exact copies only.

    The lengths in front keep neighbouring fields apart, and NULL apart from an empty text.
    """
    fields = [F.col(c).cast("string") for c in df.columns if c != "line_no"]
    lengths = [F.coalesce(F.octet_length(f).cast("string"), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *fields), 256))


def new_receipt_rows(valid: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that are loaded: no earlier file loaded the same history key.

    A row whose key has a NULL never matches, so it loads every time. Rows of
    the first file holding a key all load, even when they differ elsewhere.
    With ``columns``, only these are returned, and no others are sorted once the copies are gone.
    """
    # Copies of a row share its key, so one exchange by key serves both steps and each row moves once.
    rows = first_copy_per_file(valid.repartition(*HISTORY_KEY))
    if columns is not None:
        rows = rows.select(*dict.fromkeys(["batch_name", *HISTORY_KEY, *columns]))
    first_file = F.min("batch_name").over(Window.partitionBy(*HISTORY_KEY))
    j = rows.withColumn("__first_file", first_file)
    new = j.filter(~_all_present(HISTORY_KEY) | (F.col("batch_name") == F.col("__first_file"))).drop("__first_file")
    return new if columns is None else new.select(*columns)


def _all_present(cols: list[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def receipt_kind(mv_type: Column, situation: Column) -> Column:
    """Transaction kind of a (movement type, situation) pair."""
    out = None
    for t, s, kind in RECEIPT_RULES:
        cond = (mv_type == t) & (situation == s)
        out = F.when(cond, F.lit(kind)) if out is None else out.when(cond, F.lit(kind))
    return out.otherwise(F.lit(NO_TRANSACTION))


def classify_receipts(valid: DataFrame) -> DataFrame:
    """Kind per valid receipt row, from its movement type and situation read as integers."""
    return valid.withColumn(
        "kind",
        receipt_kind(F.col("tipo_mvto").try_cast("int"), F.col("situacion_recibo").try_cast("int")),
    )


def collapse_receipt_movements(loaded: DataFrame) -> DataFrame:
    """One row per receipt movement: smallest real receipt, largest amounts, no sums."""
    return loaded.groupBy("cod_operacion", "cod_aval", "num_recibo", "num_mvto").agg(
        F.min(F.col("num_recibo_real").try_cast("bigint")).alias("real_receipt"),
        F.max(P.comma_decimal("importe_total_recibo", 18, 2)).alias("total_amount"),
        F.max(P.comma_decimal("importe_cobrado", 18, 2)).alias("collected_amount"),
        F.count(F.lit(1)).alias("line_count"),
    )


def latest_receipt_state(loaded: DataFrame) -> DataFrame:
    """Highest movement number per receipt and the situation reached there.

    Two partial aggregations: per (receipt, movement) and then per receipt
    over its few distinct movement numbers, so no receipt's rows meet in one
    task and no join back to the rows is needed.
    """
    key = ["cod_operacion", "cod_aval", "num_recibo"]
    per_mv = loaded.withColumn("__mv", F.col("num_mvto").try_cast("int")).groupBy(*key, "__mv").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count("situacion_recibo").alias("__with_sit"),
        F.min("situacion_recibo").alias("__min_sit"),
        F.max("situacion_recibo").alias("__max_sit"),
    )
    best = per_mv.groupBy(*key).agg(
        F.max_by(
            F.struct("__mv", "__rows", "__with_sit", "__min_sit", "__max_sit"),
            F.struct(F.col("__mv").isNotNull().alias("__has"), F.col("__mv")),
        ).alias("s")
    )
    agree = (F.col("s.__with_sit") == F.col("s.__rows")) & (F.col("s.__min_sit") == F.col("s.__max_sit"))
    return best.select(
        *key,
        F.col("s.__mv").alias("latest_movement"),
        F.when(agree, F.col("s.__min_sit")).alias("latest_situation"),
        F.col("s.__rows").cast("bigint").alias("rows_at_latest"),
    )


def derive_policy_keys(df: DataFrame) -> DataFrame:
    """Product line (1-3), policy (4-11) and order id (operation 1-11 + receipt padded to 6)."""
    return df.withColumns(
        {
            "product_line": F.substring("cod_operacion", 1, 3),
            "policy": F.substring("cod_operacion", 4, 8),
            "order_id": order_id(),
        }
    )


def order_id(operation: str = "cod_operacion", receipt: str = "num_recibo") -> Column:
    return F.concat(F.substring(operation, 1, 11), F.lpad(F.col(receipt), 6, "0"))


def order_id_collisions(valid: DataFrame) -> DataFrame:
    """Order ids that two or more bonds share inside one file."""
    return (
        valid.withColumn("order_id", order_id())
        .groupBy("batch_name", "order_id")
        .agg(F.countDistinct("cod_aval").alias("bonds"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("bonds") >= 2)
    )


def _numeric_order(c: str) -> Column:
    return F.col(c).try_cast("decimal(38,6)")


def releases() -> Column:
    """Whether a movement is an issue that releases parked collections."""
    movement, situation = F.col("tipo_mvto").try_cast("int"), F.col("situacion_recibo").try_cast("int")
    return F.coalesce((movement == RELEASING_PAIR[0]) & (situation == RELEASING_PAIR[1]), F.lit(False))


def release_parked(loaded: DataFrame) -> DataFrame:
    """For each parked collection, the first file at or after its own that releases it.

    Parked rows are (13, 12) movements; releasing rows are (15, 22) with the
    same operation and risk code. The search runs on distinct (key, file)
    pairs, whose number per key is bounded by the number of files, and the
    answer is joined back to the parked rows on (key, file).
    ``issue_line_no`` is the releasing row that comes first by bond,
    receipt and movement number.
    """
    mv = F.col("tipo_mvto").try_cast("int")
    sit = F.col("situacion_recibo").try_cast("int")
    key = ["cod_operacion", "cod_riesgo"]
    parked = loaded.filter((mv == PARKED_PAIR[0]) & (sit == PARKED_PAIR[1]))
    releasing = loaded.filter(releases())

    issue = releasing.groupBy(*key, F.col("batch_name").alias("released_batch")).agg(
        F.min_by(
            "line_no",
            F.struct(
                _numeric_order("cod_aval"),
                _numeric_order("num_recibo"),
                _numeric_order("num_mvto"),
                F.col("line_no"),
            ),
        ).alias("issue_line_no")
    )
    events = parked.select(*key, "batch_name", F.lit(0).alias("__release")).distinct().unionByName(
        issue.select(*key, F.col("released_batch").alias("batch_name"), F.lit(1).alias("__release"))
    )
    ahead = (
        Window.partitionBy(*key)
        .orderBy("batch_name", "__release")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    found = (
        events.withColumn(
            "released_batch", F.min(F.when(F.col("__release") == 1, F.col("batch_name"))).over(ahead)
        )
        .filter(F.col("__release") == 0)
        .drop("__release")
    )
    found = found.join(issue, key + ["released_batch"], "left").select(
        *[F.col(k).alias(f"__k_{k}") for k in key],
        F.col("batch_name").alias("__file"),
        "released_batch",
        "issue_line_no",
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key] + [F.col("batch_name") == F.col("__file")]
    out = parked.select(*key, "batch_name", "line_no").join(found, cond, "left")
    return out.select("batch_name", "line_no", "released_batch", "issue_line_no")


def parking_age(release: DataFrame, all_batches: DataFrame) -> DataFrame:
    """Collections still parked, with the days since their own file.

    Age is counted to the latest file date over ``all_batches`` (a column
    ``batch_name`` listing every delivered file).
    """
    # One date: the newest file delivered so far.
    latest = all_batches.select(P.file_date("batch_name").alias("d")).agg(F.max("d")).first()[0]
    waiting = release.filter(F.col("released_batch").isNull()).select(
        "batch_name", "line_no", P.file_date("batch_name").alias("file_date")
    )
    return waiting.select(
        "batch_name",
        "line_no",
        "file_date",
        F.datediff(F.lit(latest).cast("date"), "file_date").cast("int").alias("age_days"),
    )
