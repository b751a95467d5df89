"""Service-commission flow: fixed-width lines to settlement header and detail.

A monthly commission file holds one 148-character line per commission
movement. The flow slices the lines, decides which are sent to settlement,
corrects the country from the broker master, stages one transaction and one
broker assignment per sent line, and sums the sent lines per broker and month
into settlement headers, with one labelled detail line per sent line.

Everything is expressed with built-in column functions so the decoding runs
inside whole-stage codegen; the only shuffles are the de-duplication of
repeated lines (spread by line hash) and the header aggregation (after a
map-side partial sum, so a broker holding a large share of the lines does not
load one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P
from brokerledger.functions.joins import dense_ids, number_within

# Width of a commission line; shorter lines are rejected, longer ones cut.
LINE_WIDTH = 148

# Fixed-width layout of a commission line: (field, 1-based start, length, kind).
COMMISSION_LAYOUT = [
    ("close_month", 1, 6, "text"),
    ("company", 7, 1, "text"),
    ("country_id", 8, 3, "int"),
    ("policy", 11, 11, "text"),
    ("annuity_date", 22, 8, "date"),
    ("guarantee", 30, 2, "text"),
    ("risk", 32, 1, "text"),
    ("channel", 33, 1, "text"),
    ("broker_code", 34, 4, "text"),
    ("broker_type", 38, 3, "text"),
    ("commission_type", 41, 3, "text"),
    ("invoice_type", 44, 3, "text"),
    ("invoice_number", 47, 8, "text"),
    ("currency", 55, 3, "text"),
    ("movement_date", 58, 8, "date"),
    ("movement_number", 66, 4, "int"),
    ("movement_type", 70, 3, "int"),
    ("sub_code", 73, 4, "text"),
    ("issued_amount", 77, 18, "amount"),
    ("issued_commission", 95, 18, "amount"),
    ("collected_amount", 113, 18, "amount"),
    ("collected_commission", 131, 18, "amount"),
]

# Commission types and movement types whose lines are sent to settlement.
SENT_COMMISSION_TYPES = ["014", "015"]
SENT_MOVEMENT_TYPES = [2, 3]

# Countries whose brokers override the country of a commission line (Spain, Chile).
BROKER_COUNTRY_OVERRIDES = [116, 151]

# Labels of commission types and movement types on settlement lines.
COMMISSION_TYPE_LABELS = {1: "EMISIÓN", 2: "RENOVACIÓN", 3: "PRESENTACIÓN"}
MOVEMENT_TYPE_LABELS = {
    1: "Emisión automática",
    2: "Cobro automático",
    3: "Anulación cobro automático",
    4: "Anulación emisión automática",
    5: "Emisión manual",
    6: "Cobro manual",
    7: "Anulación cobro manual",
    8: "Anulación emisión manual",
}
UNKNOWN_LABEL = "Desconocido"

# Constant texts of the settlement report.
SETTLEMENT_CONCEPT = "Ingresos por servicio"
SETTLEMENT_PRODUCT_TEXT = "Servicios"

# Monthly calendar used to give a close month its period.
MONTHLY_CALENDAR = "Mensual"

HEADER_KEY = ["batch_name", "broker_code", "sub_code", "close_month", "currency"]

SHORT_LINE = "short_line"


def _field(line, start: int, length: int, kind: str):
    raw = F.substring(line, start, length)
    if kind == "text":
        return raw
    if kind == "int":
        return P.digits_int(raw)
    if kind == "date":
        return P.ymd_date(raw)
    if kind == "amount":
        return P.signed_amount(raw)
    raise ValueError(kind)


def split_short_lines(lines: DataFrame, width: int = LINE_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Lines of full width and the rejects (shorter lines, with a reason)."""
    ok = F.length("line") >= width
    rejects = lines.filter(~ok | F.col("line").isNull()).select(
        "batch_name", "line_no", "line", F.lit(SHORT_LINE).alias("reason")
    )
    return lines.filter(ok), rejects


def decode_lines(lines: DataFrame, layout=COMMISSION_LAYOUT, width: int = LINE_WIDTH) -> DataFrame:
    """Slice full-width lines into typed fields in one projection.

    Input: ``batch_name, line_no, line``. Characters after ``width`` are
    ignored; shorter lines must have been split off by :func:`split_short_lines`.
    """
    line = F.substring("line", 1, width)
    fields = [_field(line, s, n, k).alias(name) for name, s, n, k in layout]
    return lines.select("batch_name", "line_no", *fields)


def read_commission_feed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded rows and short-line rejects of a commission feed."""
    full, rejects = split_short_lines(lines)
    return decode_lines(full), rejects


def distinct_batch_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated lines of one batch counted once, keeping the lowest line number.

    The aggregation is partial on the map side, so repeats collapse before
    the shuffle.
    """
    return lines.groupBy("batch_name", "line").agg(F.min("line_no").alias("line_no"))


def is_sent(commission_type="commission_type", movement_type="movement_type"):
    return (
        F.col(commission_type).isin(SENT_COMMISSION_TYPES)
        & F.col(movement_type).isin(SENT_MOVEMENT_TYPES)
    ).eqNullSafe(F.lit(True))


def eligible_commissions(decoded: DataFrame) -> DataFrame:
    """Status per decoded line: ``ENVIADA`` when sent to settlement, else ``NO_APLICA``."""
    return decoded.withColumn(
        "status", F.when(is_sent(), F.lit("ENVIADA")).otherwise(F.lit("NO_APLICA"))
    )


def live_brokers(brokers: DataFrame) -> DataFrame:
    """Live broker versions, one per (code, sub-code): the smallest id wins a tie."""
    live = brokers.filter(P.is_live("removed_at"))
    w = Window.partitionBy("broker_code", "sub_code").orderBy("broker_id")
    return live.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r")


def broker_display_name(first="first_name", last="surname_or_company"):
    """First name and a space when present, then surname or company."""
    return F.concat(F.coalesce(F.concat(F.col(first), F.lit(" ")), F.lit("")), F.col(last))


def correct_country(decoded: DataFrame, brokers: DataFrame) -> DataFrame:
    """Take the broker's country when it is Spanish or Chilean and differs.

    Adds ``corrected``. A NULL line country stays NULL; a line whose broker is
    unknown keeps its own country.
    """
    b = live_brokers(brokers).select(
        "broker_code", "sub_code", F.col("country_id").alias("__broker_country")
    )
    j = decoded.join(b, ["broker_code", "sub_code"], "left")
    change = (
        F.col("country_id").isNotNull()
        & F.col("__broker_country").isin(BROKER_COUNTRY_OVERRIDES)
        & (F.col("__broker_country") != F.col("country_id"))
    ).eqNullSafe(F.lit(True))
    return j.withColumn("corrected", change).withColumn(
        "country_id", F.when(change, F.col("__broker_country")).otherwise(F.col("country_id"))
    ).drop("__broker_country")


def sent_lines(lines: DataFrame) -> DataFrame:
    """Full-width, de-duplicated, sent lines, decoded."""
    full, _ = split_short_lines(lines)
    decoded = decode_lines(distinct_batch_lines(full))
    return decoded.filter(is_sent())


def position_code(broker_code="broker_code", sub_code="sub_code"):
    """``NNNN-NNNN`` broker position; a blank sub-code reads ``0000``."""
    sub = F.when(P.is_blank(sub_code), F.lit("0000")).otherwise(F.lpad(F.col(sub_code), 4, "0"))
    return F.concat(F.lpad(F.col(broker_code), 4, "0"), F.lit("-"), sub)


def commission_transactions(sent: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """One service-commission transaction per sent line.

    ``subline`` is movement type, movement number, commission type (the
    fixed-width texts of the line) and a per-policy sequence of at least three
    digits; the sequence is numbered without sorting a whole policy in one
    task, and every (order_id, subline) is unique.
    """
    base = sent.withColumn("order_id", F.col("policy"))
    numbered = number_within(base, ["order_id"], ["batch_name", "line_no"], "__seq")
    seq_text = F.when(F.col("__seq") < 1000, F.lpad(F.col("__seq").cast("string"), 3, "0")).otherwise(
        F.col("__seq").cast("string")
    )
    mv_type = F.lpad(F.col("movement_type").cast("string"), 3, "0")
    mv_num = F.lpad(F.coalesce(F.col("movement_number").cast("string"), F.lit("")), 4, "0")
    return numbered.select(
        "batch_name",
        "line_no",
        "order_id",
        F.col("close_month").alias("line_id"),
        F.concat(mv_type, mv_num, F.col("commission_type"), seq_text).alias("subline"),
        F.lit("Servicios").alias("event_type"),
        F.col("collected_amount").alias("value"),
        F.lit("EUR").alias("unit"),
        F.col("movement_date").alias("event_date"),
        F.when(F.col("movement_type") == 3, F.lit("AC")).otherwise(F.lit("C")).alias("kind"),
    )


def commission_assignments(sent: DataFrame) -> DataFrame:
    """Each staged transaction assigned 100% to its broker position code."""
    return sent.select(
        "batch_name",
        "line_no",
        F.col("policy").alias("order_id"),
        F.col("close_month").alias("line_id"),
        position_code().alias("position"),
        F.lit(100).alias("share"),
        "channel",
    )


def settlement_header(sent: DataFrame, brokers: DataFrame) -> DataFrame:
    """Collected amount and commission per batch, broker, sub-code, month and currency.

    Voids keep the sign they arrived with; NULL amounts are ignored. The
    broker name comes from the live broker master, NULL when unknown.
    """
    agg = sent.groupBy(*HEADER_KEY).agg(
        F.sum("collected_amount").alias("collected_amount"),
        F.sum("collected_commission").alias("collected_commission"),
        F.count(F.lit(1)).alias("line_count"),
    )
    b = live_brokers(brokers).select(
        "broker_code",
        "sub_code",
        broker_display_name().alias("broker_name"),
        "position_id",
    )
    j = agg.join(b, ["broker_code", "sub_code"], "left")
    return j.select(
        *HEADER_KEY,
        "broker_name",
        P.month_last_day("close_month").alias("settlement_date"),
        "collected_amount",
        "collected_commission",
        "line_count",
        "position_id",
    )


def assign_settlement_ids(header: DataFrame) -> DataFrame:
    """Settlement ids 1..H over the headers, numbered in header-key order per bucket."""
    return dense_ids(header, HEADER_KEY, "settlement_id")


def line_settlement_ids(sent: DataFrame, header_ids: DataFrame) -> DataFrame:
    """Each sent line gets its header's id, joined on the full header key."""
    h = header_ids.select(*HEADER_KEY, "settlement_id")
    return sent.join(h, HEADER_KEY, "inner")


def label(code_col, labels: dict[int, str], default: str = UNKNOWN_LABEL):
    """Name of a numeric code from a small fixed table, ``default`` when unknown."""
    m = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    code = F.col(code_col) if isinstance(code_col, str) else code_col
    return F.coalesce(F.try_element_at(m, code.try_cast("int")), F.lit(default))


def label_codes(df: DataFrame) -> DataFrame:
    """Name commission types and movement types, defaulting to ``Desconocido``."""
    return df.withColumn("commission_type_label", label("commission_type", COMMISSION_TYPE_LABELS)).withColumn(
        "movement_type_label", label("movement_type", MOVEMENT_TYPE_LABELS)
    )


def close_months(lines: DataFrame) -> DataFrame:
    """Distinct close months (first 6 characters) that read as a valid ``yyyyMM``."""
    m = F.substring("line", 1, 6)
    return (
        lines.select(m.alias("close_month"))
        .filter(P.month_first_day("close_month").isNotNull())
        .distinct()
    )


def assign_period(months: DataFrame, periods: DataFrame, calendar: str = MONTHLY_CALENDAR) -> DataFrame:
    """Live period of ``calendar`` lying within each close month; NULL if none.

    A period lies within the month when it starts on or after the month's
    first day and ends on or before the next month's first day. The join is an
    equi-join on the month a period can belong to, followed by the exact
    range test; two matches for one month fail the job.
    """
    live = periods.filter((F.col("calendar_name") == calendar) & P.is_live("removed_at"))
    # A period can only lie within the month it starts in, or (when it is
    # empty and starts on a first day) within the month before.
    cand = live.select(
        "period_id",
        "start_date",
        "end_date",
        F.explode(
            F.array_distinct(
                F.array(
                    F.trunc("start_date", "MM"),
                    F.when(
                        (F.col("start_date") == F.col("end_date")) & (F.dayofmonth("start_date") == 1),
                        F.add_months("start_date", -1),
                    ).otherwise(F.trunc("start_date", "MM")),
                )
            )
        ).alias("month_start"),
    )
    m = months.withColumn("__month", P.month_first_day("close_month"))
    within = (F.col("start_date") >= F.col("__month")) & (F.col("end_date") <= F.add_months("__month", 1))
    j = m.join(cand, (m["__month"] == cand["month_start"]) & within, "left")
    g = j.groupBy("close_month").agg(
        F.count("period_id").alias("__n"), F.max("period_id").alias("period_id")
    )
    return g.select(
        "close_month",
        F.when(
            F.col("__n") > 1,
            F.raise_error(F.concat(F.lit("several live periods lie within month "), F.col("close_month"))),
        )
        .otherwise(F.col("period_id"))
        .cast("bigint")
        .alias("period_id"),
    )


def settlement_detail(
    sent_with_ids: DataFrame,
    brokers: DataFrame,
    ref_codes: DataFrame,
    holders: DataFrame | None,
    month_periods: DataFrame,
) -> DataFrame:
    """One labelled settlement line per sent commission line.

    ``sent_with_ids`` holds the decoded sent lines with their header's
    ``settlement_id`` (joined on the full header key, so several currencies,
    countries or batches of one broker and month never multiply lines).
    Broker name and position come from the live broker master, the entity
    from the company classifier of the line's country, the holder from the
    policyholder table and the period from the monthly calendar.
    """
    b = live_brokers(brokers).select(
        "broker_code", "sub_code", broker_display_name().alias("broker_name"), "position_id"
    )
    entities = (
        ref_codes.filter(F.col("domain") == "company")
        .select(F.col("parent_code").try_cast("int").alias("country_id"), F.col("code").alias("entity"))
        .groupBy("country_id")
        .agg(F.min("entity").alias("entity"))
    )
    countries = (
        ref_codes.filter(F.col("domain") == "country")
        .select(F.col("code").alias("__cc"), F.col("name").alias("country_name"))
        .groupBy("__cc")
        .agg(F.min("country_name").alias("country_name"))
    )
    d = sent_with_ids.join(b, ["broker_code", "sub_code"], "left")
    d = d.join(entities, ["country_id"], "left")
    d = d.withColumn("__cc", F.col("country_id").cast("string")).join(countries, ["__cc"], "left").drop("__cc")
    if holders is not None:
        h = holders.select(F.col("num_poliza").alias("policy"), F.col("tomador").alias("holder_name"))
        d = d.join(h, ["policy"], "left")
    else:
        d = d.withColumn("holder_name", F.lit(None).cast("string"))
    d = d.join(month_periods, ["close_month"], "left")
    d = label_codes(d)
    last_day = P.month_last_day("close_month")
    return d.select(
        "settlement_id",
        "batch_name",
        "line_no",
        "broker_code",
        "sub_code",
        "broker_name",
        "position_id",
        "country_id",
        "country_name",
        "company",
        "entity",
        F.lit(SETTLEMENT_CONCEPT).alias("concept"),
        F.lit(SETTLEMENT_PRODUCT_TEXT).alias("product_text"),
        last_day.alias("settlement_date"),
        "annuity_date",
        "invoice_number",
        last_day.alias("invoice_date"),
        "movement_date",
        F.substring("policy", 1, 3).alias("product_line"),
        F.substring("policy", 4, 8).alias("policy_number"),
        "policy",
        "holder_name",
        "close_month",
        "currency",
        "commission_type",
        "commission_type_label",
        "movement_type",
        "movement_type_label",
        "collected_amount",
        "collected_commission",
        "period_id",
    )


CUBE_DIMENSIONS = (
    "batch_name", "close_month", "company", "country_id", "product_line", "broker_code", "sub_code",
    "commission_type", "movement_type", "currency",
)
CUBE_MEASURES = ("collected_amount", "collected_commission")


def cube_totals(facts: DataFrame) -> DataFrame:
    """Sent lines summed by every dimension of the cube, one of which is the file."""
    sums = [F.sum(m).cast("decimal(38,3)").alias(m) for m in CUBE_MEASURES]
    return (
        facts.withColumn("product_line", F.substring("policy", 1, 3))
        .groupBy(*CUBE_DIMENSIONS).agg(*sums, F.count(F.lit(1)).alias("lines"))
    )


def query_cube(totals: DataFrame, dimensions: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums of the chosen measures and number of lines per combination of the chosen dimensions, from stored totals."""
    unknown = [*(set(dimensions) - set(CUBE_DIMENSIONS)), *(set(measures) - set(CUBE_MEASURES))]
    if unknown:
        raise ValueError(f"not a dimension or measure of the cube: {', '.join(sorted(unknown))}")
    sums = [F.sum(m).cast("decimal(38,3)").alias(m) for m in dict.fromkeys(measures)]
    return totals.groupBy(*dict.fromkeys(dimensions)).agg(*sums, F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"))


def settlement_cube(header: DataFrame) -> DataFrame:
    """Collected sums by month and currency, with month subtotals and a grand total."""
    return header.rollup("close_month", "currency").agg(
        F.sum("collected_amount").cast("decimal(38,3)").alias("collected_amount"),
        F.sum("collected_commission").cast("decimal(38,3)").alias("collected_commission"),
        F.count(F.lit(1)).alias("headers"),
    )


def report_page(header: DataFrame, size: int = 1000, offset: int = 0) -> DataFrame:
    """A page of the settlement report, largest collected commission first.

    Ties are broken on the full header key, so the page is the same on every
    run. Spark plans this as a per-partition top-k, not a full sort.
    """
    order = [F.col("collected_commission").desc_nulls_last()] + [F.col(k).asc() for k in HEADER_KEY]
    top = header.orderBy(*order).limit(offset + size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") > offset).select(
        "rank", *HEADER_KEY, "collected_commission"
    )
