"""Credit and surety portfolio movements: typing, broker intervals, country check.

Daily movement files describe changes to the broker portfolio: which broker
holds which policy (credit) or bond (surety), from when to when and with what
share. Every field arrives as text. These steps turn the text into typed
history rows with guarded casts (a value is read only when it holds exactly
one run of digits), derive each broker's interval, normalise broker keys and
mark movements whose country is not admitted so they are never applied.

All steps are projections over the scan, plus one small broadcast lookup of
admitted countries; nothing here shuffles the movement rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P



def open_end() -> Column:
    """Date standing for an interval with no end."""
    return F.lit(P.OPEN_END_DATE).cast("date")

# Expiry read as "no end" on bonds.
SURETY_OPEN_EXPIRY = "2099-12-31"

# Country ids 1-52 are provinces of Spain (116).
PROVINCE_IDS = (1, 52)
SPAIN = 116

# Classifier listing the admitted countries.
ADMITTED_COUNTRY_DOMAIN = "classifier"
ADMITTED_COUNTRY_CODE = "ID Paises"

PENDING = "PENDIENTE"
COUNTRY_ERROR = "ERROR_PAIS"


def pad_left(c: Column, width: int = 4, fill: str = "0") -> Column:
    """Left-pad to ``width``; longer values are kept whole, never cut."""
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))


def fold_country(country: Column) -> Column:
    """Province ids 1-52 become Spain (116)."""
    return F.when(country.between(*PROVINCE_IDS), F.lit(SPAIN)).otherwise(country)


def credit_broker_key(broker: str = "idmediador", sub: str = "idsubclave") -> Column:
    """``NNNN-NNNN`` from broker code and sub-code, each trimmed and padded.

    A NULL or blank sub-code reads ``0000``; a NULL broker gives NULL.
    """
    b = pad_left(F.trim(F.col(broker)))
    s = F.when(P.is_blank(sub), F.lit("0000")).otherwise(pad_left(F.trim(F.col(sub))))
    return F.when(F.col(broker).isNotNull(), F.concat(b, F.lit("-"), s))


def surety_broker_key(broker: str = "idmediador") -> Column:
    """Normalise a bond broker code to ``NNNN-NNNN``.

    ``12-3`` and ``12_3`` give ``0012-0003``; without a separator, a code of
    more than 4 characters gives ``0000-0000`` and a shorter one is padded
    and gets ``-0000``. NULL stays NULL.
    """
    t = F.trim(F.col(broker))
    has_sep = t.rlike("[-_]")
    first = F.regexp_extract(t, r"^([^-_]*)[-_]", 1)
    rest = F.regexp_extract(t, r"^[^-_]*[-_](.*)$", 1)
    with_sep = F.concat(pad_left(first), F.lit("-"), pad_left(rest))
    without = F.when(F.length(t) > 4, F.lit("0000-0000")).otherwise(F.concat(pad_left(t), F.lit("-0000")))
    return F.when(t.isNull(), F.lit(None).cast("string")).when(has_sep, with_sep).otherwise(without)


def credit_columns() -> list[Column]:
    """Typed columns of a credit movement, as expressions over the raw fields."""
    issue = P.guarded_date("fecha_emision")
    return [
        F.col("idmodalidad").alias("product_line"),
        F.col("num_poliza").alias("policy"),
        P.guarded_int("num_anualidad").alias("year"),
        issue.alias("issue_date"),
        F.coalesce(P.guarded_date("fecha_efecto"), issue).alias("effective_date"),
        F.coalesce(P.guarded_date("fecha_vencimiento"), open_end()).alias("expiry_date"),
        P.guarded_int("idtipo_mov").alias("movement_type"),
        (P.guarded_decimal("porc_intermediacion", 30, 3) * F.lit(100)).cast("decimal(30,3)").alias("share"),
        credit_broker_key().alias("broker_key"),
        fold_country(P.guarded_int("idpais")).alias("country_id"),
    ]


def type_credit_movements(raw: DataFrame) -> DataFrame:
    """Typed credit history rows (one per raw row)."""
    return raw.select("batch_name", "line_no", *credit_columns())


def clean_holder_name(c: str = "nombre_tomador") -> Column:
    """Tabs to spaces, double quotes removed, trailing blanks cut."""
    return F.regexp_replace(F.translate(F.translate(F.col(c), "\t", " "), '"', ""), " +$", "")


def type_surety_movements(raw: DataFrame, keep: list | None = None) -> DataFrame:
    """Typed surety history rows (one per raw row); ``keep`` adds more columns."""
    expiry = P.guarded_date("fecha_vencimiento")
    no_expiry = expiry.isNull() | (expiry == F.lit(SURETY_OPEN_EXPIRY).cast("date"))
    return raw.select(
        "batch_name",
        "line_no",
        P.guarded_int("num_poliza", "bigint").alias("policy"),
        P.guarded_decimal("num_aval_fianza", 30, 0).alias("bond"),
        P.guarded_decimal("num_aval_host", 30, 0).alias("host_bond"),
        P.guarded_date("fecha_efecto").alias("effective_date"),
        F.when(no_expiry, open_end()).otherwise(expiry).alias("end_date"),
        P.guarded_int("idtipo_mov").alias("movement_type"),
        surety_broker_key().alias("broker_key"),
        clean_holder_name().alias("holder_name"),
        *(keep or []),
    )


def interval_columns() -> list[Column]:
    """Start and end of a credit movement's broker interval.

    Start is the first that applies: no start but a valid end gives the end;
    no end and a start after a valid expiry gives the expiry; a valid start;
    a valid effective date; the issue date. End is a valid end, else a valid
    expiry, else NULL.
    """
    start, end = P.ymd_date("fecha_ini"), P.ymd_date("fecha_fin")
    eff, exp, issue = P.ymd_date("fecha_efecto"), P.ymd_date("fecha_vencimiento"), P.ymd_date("fecha_emision")
    start_date = (
        F.when(start.isNull() & end.isNotNull(), end)
        .when(end.isNull() & start.isNotNull() & exp.isNotNull() & (start > exp), exp)
        .when(start.isNotNull(), start)
        .when(eff.isNotNull(), eff)
        .otherwise(issue)
    )
    return [start_date.alias("start_date"), F.coalesce(end, exp).alias("end_date")]


def broker_interval(raw: DataFrame) -> DataFrame:
    """Broker interval of each credit movement; a zero-length interval is inactive."""
    return raw.select("batch_name", "line_no", *interval_columns()).withColumn(
        "active", F.when(F.col("start_date") == F.col("end_date"), F.lit(0)).otherwise(F.lit(1))
    )


def typed_credit_with_status(raw: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Typed credit rows with interval and country status, in one projection."""
    return country_status(raw, ref_codes).select(
        "batch_name", "line_no", *credit_columns(), *interval_columns(), "status"
    )


def admitted_countries(ref_codes: DataFrame) -> DataFrame:
    """Country ids admitted by the classifier (distinct, a handful of rows)."""
    return (
        ref_codes.filter(
            (F.col("domain") == ADMITTED_COUNTRY_DOMAIN) & (F.col("code") == ADMITTED_COUNTRY_CODE)
        )
        .select(P.trimmed_int("parent_code").alias("__admitted"))
        .filter(F.col("__admitted").isNotNull())
        .distinct()
    )


def country_status(df: DataFrame, ref_codes: DataFrame, country: str = "idpais") -> DataFrame:
    """Add ``status``: pending when the country is a province or admitted, else a country error."""
    cid = P.trimmed_int(country)
    admitted = admitted_countries(ref_codes)
    tagged = df.withColumn("__cid", cid)
    j = tagged.join(admitted, tagged["__cid"] == admitted["__admitted"], "left")
    ok = F.col("__cid").between(*PROVINCE_IDS) | F.col("__admitted").isNotNull()
    return j.withColumn(
        "status", F.when(F.coalesce(ok, F.lit(False)), F.lit(PENDING)).otherwise(F.lit(COUNTRY_ERROR))
    ).drop("__cid", "__admitted")


def latest_policy_year(raw: DataFrame) -> DataFrame:
    """Highest policy year and movement count per product line and policy."""
    year = P.digits_int("num_anualidad")
    return raw.groupBy("idmodalidad", "num_poliza").agg(
        F.max(year).alias("latest_year"), F.count(F.lit(1)).alias("movements")
    )


PLAIN_MERGE_KEY = ["product_line", "policy", "broker_key", "start_date"]
PLAIN_MERGE_VALUES = ["year", "effective_date", "expiry_date", "end_date", "share", "country_id", "source_batch"]


def merge_portfolio_plain(applied: DataFrame) -> DataFrame:
    """Upsert movements on (product line, policy, broker, start) whatever their type.

    ``applied`` holds typed, pending movements with ``start_date`` and
    ``end_date``. Applying them in (file, line) order from an empty portfolio
    leaves, per key, the values of the last movement; this is computed as a
    partial aggregate (``max_by`` on the file and line), so a hot key costs no
    more than any other. A key with a NULL never matches, so each such row
    stays a row of its own.
    """
    rows = applied.withColumn("source_batch", F.col("batch_name"))
    keyed = F.lit(True)
    for k in PLAIN_MERGE_KEY:
        keyed = keyed & F.col(k).isNotNull()
    merged = rows.filter(keyed).groupBy(*PLAIN_MERGE_KEY).agg(
        F.max_by(F.struct(*PLAIN_MERGE_VALUES), F.struct("batch_name", "line_no")).alias("v")
    )
    merged = merged.select(*PLAIN_MERGE_KEY, *[F.col(f"v.{c}").alias(c) for c in PLAIN_MERGE_VALUES])
    loose = rows.filter(~keyed).select(*PLAIN_MERGE_KEY, *PLAIN_MERGE_VALUES)
    return merged.unionByName(loose)
