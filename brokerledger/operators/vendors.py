"""Vendor master: broker data turned into vendor records for the finance system.

Every live broker is paid through one vendor record per legal entity that
serves its business unit and channel. A vendor record carries the broker's
name, address, tax id, bank data and the payment method and terms that the
entity applies to a broker of that country. Records wait in a queue as
pending (``PTE_ENVIO``) until the interface file is written.

The broker master and the finance settings are dimension tables: the
settings (a few dozen rows) and the country and bank classifiers are joined
with a size-checked broadcast, so the broker rows are never shuffled for a
lookup. Only the queue replacement and the queue check join two tables of
broker size, on their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.functions import parsing as P

PENDING_VENDOR = "PTE_ENVIO"
SENT_VENDOR = "ENVIADO"

CHILE = 151

# Home country of each entity for the account group and payment method.
ENTITY_HOME = {"CE01": "ES", "CE14": "ES", "CE03": "PT"}
SPANISH_ENTITIES = ("CE01", "CE14")
PORTUGUESE_ENTITIES = ("CE03",)

# Account groups: home country, other EU country, outside the EU, other entity.
GROUP_DOMESTIC, GROUP_EU, GROUP_FOREIGN, GROUP_OTHER = "PNAC", "PRUE", "PEXT", "PLAT"

NO_BANK_NAME = "NO_ENCONTRADO"
PLACEHOLDER_EMAIL = "noemail@noemail.com"
SUBCODE_BUSINESS_UNIT = "Spain"

# Widths vendor fields are cut to.
FIELD_WIDTHS = {
    "host_code": 10,
    "account_group": 4,
    "name": 40,
    "street": 60,
    "postcode": 10,
    "town": 40,
    "country_iso": 3,
    "language": 1,
    "phone": 30,
    "tax_id": 16,
    "branch": 4,
    "bank_name": 60,
    "iban": 34,
    "bic": 11,
    "entity": 4,
    "ledger_account": 10,
    "treasury_group": 10,
    "terms": 4,
    "method": 10,
    "vendor_group": 25,
    "entity_type": 20,
    "payment_type": 1,
    "withholding": 2,
    "change_type": 12,
}

MODES = ("new", "changed", "subcode")


def live_flag() -> Column:
    """True on the live version of a versioned row."""
    return F.coalesce(P.is_live("removed_at"), F.lit(False))


def live(df: DataFrame) -> DataFrame:
    """Live versions of a versioned table."""
    return df.filter(live_flag())


def _fold(c: str | Column) -> Column:
    return F.upper(F.trim(P.col_(c)))


def expand_vendor_entities(
    brokers: DataFrame, settings: DataFrame, business_unit: Column | None = None
) -> DataFrame:
    """One candidate per live broker and finance setting of its business unit and channel.

    Unit and channel match after trimming and ignoring case; NULL matches
    nothing. ``business_unit`` replaces the broker's own unit when given (the
    sub-code case always files under one unit).
    """
    unit = business_unit if business_unit is not None else F.col("business_unit")
    b = live(brokers).select("broker_id", _fold(unit).alias("__bu"), _fold("channel").alias("__ch"))
    s = settings.select(
        "setting_id",
        _fold("business_unit").alias("__sbu"),
        _fold("channel").alias("__sch"),
        "entity",
        "ledger_account",
        "treasury_group",
        "vendor_group",
        "entity_type",
        "payment_type",
        "branch",
    )
    j = b.join(s, (b["__bu"] == s["__sbu"]) & (b["__ch"] == s["__sch"]), "inner")
    return j.drop("__bu", "__ch", "__sbu", "__sch")


def countries(ref_codes: DataFrame) -> DataFrame:
    """Country id -> ISO code and EU flag, one row per id."""
    c = ref_codes.filter(F.col("domain") == "country").select(
        F.col("code").alias("__country_id"),
        F.struct(F.col("iso_code").alias("iso"), F.col("is_eu").alias("eu")).alias("__v"),
    )
    c = c.filter(F.col("__country_id").isNotNull()).groupBy("__country_id").agg(F.min("__v").alias("__v"))
    return c.select("__country_id", F.col("__v.iso").alias("iso_code"), F.col("__v.eu").alias("is_eu"))


def with_broker_country(candidates: DataFrame, brokers: DataFrame, ref_codes: DataFrame) -> DataFrame:
    """Candidates with the broker's country, ISO code, EU flag, payment form and self-billing."""
    b = live(brokers).select(
        F.col("broker_id").alias("__bid"), "country_id", "payment_form", "self_billing"
    )
    j = candidates.join(b, candidates["broker_id"] == b["__bid"], "left").drop("__bid")
    c = countries(ref_codes)
    j = j.join(c, j["country_id"].cast("string") == c["__country_id"], "left")
    return j.drop("__country_id")


def account_group() -> Column:
    """Domestic, EU, foreign or other group from entity and the broker's country."""
    home = F.when(F.col("entity").isin(*SPANISH_ENTITIES), F.lit("ES")).when(
        F.col("entity").isin(*PORTUGUESE_ENTITIES), F.lit("PT")
    )
    return (
        F.when(home.isNull(), F.lit(GROUP_OTHER))
        .when(F.col("iso_code") == home, F.lit(GROUP_DOMESTIC))
        .when(F.col("is_eu") == F.lit(True), F.lit(GROUP_EU))
        .otherwise(F.lit(GROUP_FOREIGN))
    )


def payment_method() -> Column:
    """Payment method from entity, country, payment form and self-billing; '' when none applies."""
    form = F.col("payment_form")
    spanish = F.col("entity").isin(*SPANISH_ENTITIES)
    return F.coalesce(
        F.when(spanish & (form == 1), F.lit("E"))
        .when(
            spanish & (form == 2),
            F.when(~F.coalesce(F.col("is_eu") == F.lit(True), F.lit(False)), F.lit("O"))
            .when(F.coalesce(F.col("self_billing"), F.lit(False)), F.lit("X"))
            .otherwise(F.lit("W")),
        )
        .when(spanish, F.lit(""))
        .when((F.col("entity") == "CE03") & (F.col("iso_code") == "PT"), F.lit("V"))
        .when(form == 1, F.lit("C"))
        .when(form == 2, F.lit("T"))
        .when(form == 3, F.lit("P")),
        F.lit(""),
    )


def payment_terms(method: Column) -> Column:
    return F.when(method == "", F.lit("")).otherwise(F.concat(F.lit("000"), method))


def classify_account_group(candidates: DataFrame, brokers: DataFrame, ref_codes: DataFrame) -> DataFrame:
    j = with_broker_country(candidates, brokers, ref_codes)
    return j.select("broker_id", "setting_id", account_group().alias("account_group"))


def derive_payment_terms(candidates: DataFrame, brokers: DataFrame, ref_codes: DataFrame) -> DataFrame:
    j = with_broker_country(candidates, brokers, ref_codes)
    m = payment_method()
    return j.select("broker_id", "setting_id", m.alias("method"), payment_terms(m).alias("terms"))


def banks(ref_codes: DataFrame) -> DataFrame:
    """(bank key, country) -> bank name, the smallest name when a key repeats."""
    return (
        ref_codes.filter(F.col("domain") == "bank")
        .groupBy(F.col("code").alias("__bank_key"), F.col("parent_code").alias("__bank_country"))
        .agg(F.min("name").alias("__bank_name"))
    )


def bank_columns(ref_codes: DataFrame, df: DataFrame, iban: str = "iban") -> DataFrame:
    """Add ``iban`` (spaces removed), ``country``, ``bank_key``, ``account`` and ``bank_name``."""
    clean = F.regexp_replace(F.col(iban), r"\s", "")
    df = df.withColumn("iban", clean)
    country = F.substring("iban", 1, 2)
    df = df.withColumns(
        {
            "country": country,
            "bank_key": F.substring("iban", 5, 8),
            "account": F.when(country == "PT", F.substring("iban", 13, 11)).otherwise(
                F.substring(F.col("iban"), F.lit(15), F.length("iban"))
            ),
        }
    )
    b = banks(ref_codes)
    looked = (df["bank_key"] == b["__bank_key"]) & (df["country"] == b["__bank_country"]) & df[
        "country"
    ].isin("ES", "PT")
    j = df.join(b, looked, "left")
    name = F.when(F.col("iban").isNotNull(), F.coalesce(F.col("__bank_name"), F.lit(NO_BANK_NAME)))
    return j.withColumn("bank_name", name).drop("__bank_key", "__bank_country", "__bank_name")


def derive_bank_fields(brokers: DataFrame, ref_codes: DataFrame) -> DataFrame:
    b = live(brokers).select("broker_id", "iban")
    return bank_columns(ref_codes, b).select("broker_id", "iban", "country", "bank_key", "account", "bank_name")


def chilean_tax_id(tax_id: Column, country_id: Column) -> Column:
    """Chilean tax ids get a hyphen before the check character unless they have one."""
    needs = (country_id == CHILE) & tax_id.isNotNull() & (tax_id != "") & (
        F.substring(tax_id, -2, 1) != "-"
    )
    fixed = F.concat(F.left(tax_id, F.length(tax_id) - 1), F.lit("-"), F.right(tax_id, F.lit(1)))
    return F.when(needs, fixed).otherwise(tax_id)


def normalize_tax_ids(brokers: DataFrame) -> DataFrame:
    b = brokers.select("broker_id", F.col("tax_id").alias("tax_id_in"), "country_id")
    fixed = chilean_tax_id(F.col("tax_id_in"), F.col("country_id"))
    return b.select(
        "broker_id",
        fixed.alias("tax_id"),
        (~fixed.eqNullSafe(F.col("tax_id_in"))).alias("changed"),
    )


def cut(c: Column, width: int) -> Column:
    return F.substring(F.trim(c), 1, width)


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def vendor_records(
    brokers: DataFrame,
    settings: DataFrame,
    ref_codes: DataFrame,
    mode: str | None = "new",
) -> DataFrame:
    """Vendor rows, one per live broker and matching entity, cut to field widths.

    The mode is ``new`` (placeholder e-mail when missing), ``changed`` (empty
    fields are left out as NULL and withholding is never sent) or ``subcode``
    (entities of one fixed business unit). With ``mode=None`` each broker row
    names its own mode in a ``case`` column, so all modes are built in one
    pass. Rows enter the queue as pending.
    """
    if mode is not None and mode not in MODES:
        raise ValueError(f"unknown vendor mode {mode!r}")
    if mode is not None:
        brokers = brokers.withColumn("case", F.lit(mode))
    unit = F.when(F.col("case") == "subcode", F.lit(SUBCODE_BUSINESS_UNIT)).otherwise(F.col("business_unit"))
    cand = expand_vendor_entities(brokers.withColumn("business_unit", unit), settings)
    b = live(brokers).select(
        F.col("broker_id").alias("__bid"),
        "case",
        "broker_code",
        "sub_code",
        "first_name",
        "surname_or_company",
        "country_id",
        "person_type",
        "host_id",
        F.col("tax_id").alias("tax_id_in"),
        F.col("iban").alias("iban_in"),
        "bic",
        "payment_form",
        "self_billing",
        "withholding_rate",
        "street",
        "postcode",
        "town",
        "region_code",
        "phone",
        "email",
    )
    j = cand.join(b, cand["broker_id"] == b["__bid"], "inner").drop("__bid")
    c = countries(ref_codes)
    j = j.join(c, j["country_id"].cast("string") == c["__country_id"], "left").drop("__country_id")
    j = bank_columns(ref_codes, j, "iban_in")
    j = j.withColumn("method", payment_method())
    changed = F.col("case") == "changed"
    name = F.concat_ws(" ", F.coalesce(F.col("first_name"), F.lit("")), F.coalesce(F.col("surname_or_company"), F.lit("")))
    has_iban = F.col("iban").isNotNull() & (F.col("iban") != "")
    whole_pct = F.floor(F.col("withholding_rate") * 100).cast("bigint").cast("string")
    email = F.when(F.col("case") == "new", F.coalesce(_blank_to_null(F.col("email")), F.lit(PLACEHOLDER_EMAIL))).otherwise(
        F.col("email")
    )
    fields = {
        "host_code": F.concat(F.coalesce(F.col("branch"), F.lit("")), F.coalesce(F.col("host_id"), F.lit(""))),
        "account_group": account_group(),
        "name": name,
        "street": F.col("street"),
        "postcode": F.col("postcode"),
        "town": F.col("town"),
        "country_iso": F.col("iso_code"),
        "region": F.when(F.col("iso_code") == "ES", F.lpad(F.trim(F.col("region_code")), 2, "0")).otherwise(F.lit("")),
        "language": F.when(F.col("iso_code") == "PT", F.lit("P")).otherwise(F.lit("S")),
        "phone": F.col("phone"),
        "email": email,
        "tax_id": chilean_tax_id(F.trim(F.col("tax_id_in")), F.col("country_id")),
        "natural_person": F.when(F.col("person_type") == "F", F.lit("X")).otherwise(F.lit("")),
        "branch": F.col("branch"),
        "has_payments": F.when(has_iban, F.lit("S")).otherwise(F.lit("N")),
        "bank_key": F.when(has_iban, F.col("bank_key")).otherwise(F.lit("")),
        "bank_name": F.coalesce(F.col("bank_name"), F.lit(NO_BANK_NAME)),
        "bank_account": F.when(has_iban, F.col("account")).otherwise(F.lit("")),
        "iban": F.when(has_iban, F.col("iban")).otherwise(F.lit("")),
        "bic": F.when(has_iban, F.coalesce(F.col("bic"), F.lit(""))).otherwise(F.lit("")),
        "entity": F.col("entity"),
        "ledger_account": F.col("ledger_account"),
        "treasury_group": F.col("treasury_group"),
        "terms": payment_terms(F.col("method")),
        "method": F.col("method"),
        "vendor_group": F.col("vendor_group"),
        "entity_type": F.col("entity_type"),
        "payment_type": F.col("payment_type"),
        "withholding": F.when(~changed, whole_pct),
        "change_type": F.col("case"),
    }
    out = []
    for k, v in fields.items():
        w = FIELD_WIDTHS.get(k)
        v = cut(v, w) if w else v
        if k not in ("host_code", "entity", "change_type"):
            v = F.when(changed, _blank_to_null(v)).otherwise(v)
        out.append(v.alias(k))
    return j.select(
        "broker_id",
        "setting_id",
        F.concat(F.col("broker_code"), F.lit("-"), F.col("sub_code")).alias("broker_key"),
        *out,
        F.lit(PENDING_VENDOR).alias("status"),
    )


def missing_master_records(
    brokers: DataFrame, participants: DataFrame, positions: DataFrame
) -> DataFrame:
    """Live brokers that lack a live participant (by tax id) or position (by code and sub-code).

    A broker without start date, code or host id cannot be registered and is
    rejected with the first missing field as the reason. ``participants``
    holds ``tax_id`` and ``removed_at``; ``positions`` holds ``position_code``
    (``code-subcode``) and ``removed_at``.
    """
    b = live(brokers).select(
        "broker_id",
        "broker_code",
        "sub_code",
        "tax_id",
        "start_date",
        "host_id",
        F.concat(F.col("broker_code"), F.lit("-"), F.col("sub_code")).alias("position_code"),
    )
    reason = (
        F.when(F.col("start_date").isNull(), F.lit("no start date"))
        .when(P.is_blank("broker_code"), F.lit("no broker code"))
        .when(P.is_blank("host_id"), F.lit("no host id"))
    )
    b = b.withColumn("rejected_reason", reason)
    part = live(participants).select(F.upper(F.trim("tax_id")).alias("__tax")).distinct()
    pos = live(positions).select(F.col("position_code").alias("__pos")).distinct()
    b = b.join(part, F.upper(F.trim(b["tax_id"])) == part["__tax"], "left").join(
        pos, b["position_code"] == pos["__pos"], "left"
    )
    out = b.select(
        "broker_id",
        "position_code",
        "tax_id",
        F.col("__tax").isNull().alias("missing_participant"),
        F.col("__pos").isNull().alias("missing_position"),
        "rejected_reason",
    )
    return out.filter(
        F.col("missing_participant") | F.col("missing_position") | F.col("rejected_reason").isNotNull()
    )


def verify_vendor_queue(brokers: DataFrame, queue: DataFrame) -> DataFrame:
    """Per live broker: does a pending vendor row with its tax id exist (ignoring case)?"""
    b = live(brokers).select("broker_id", "tax_id")
    q = (
        queue.filter(F.col("status") == PENDING_VENDOR)
        .select(F.upper(F.trim("tax_id")).alias("__tax"))
        .filter(F.col("__tax").isNotNull())
        .distinct()
    )
    key = F.upper(F.trim(chilean_tax_id(F.col("tax_id"), F.col("country_id"))))
    b = live(brokers).select("broker_id", "tax_id", key.alias("__key"))
    j = b.join(q, b["__key"] == q["__tax"], "left")
    return j.select("broker_id", "tax_id", F.col("__tax").isNotNull().alias("queued"))


def replace_pending_vendors(queue: DataFrame, new: DataFrame) -> DataFrame:
    """Next state of the vendor queue after ``new`` records arrive.

    A new or changed record (``change_type``) replaces the pending row of the
    same host code and entity; rows already sent stay. Sub-code records only
    append. Both inputs carry the vendor record columns.
    """
    new = new.select(*queue.columns)
    keys = (
        new.filter(F.col("change_type") != "subcode")
        .select(F.col("host_code").alias("__hc"), F.col("entity").alias("__en"))
        .distinct()
    )
    pending = queue.filter(F.col("status") == PENDING_VENDOR)
    kept_pending = pending.join(
        keys, (pending["host_code"] == keys["__hc"]) & (pending["entity"] == keys["__en"]), "left_anti"
    )
    others = queue.filter(~F.coalesce(F.col("status") == PENDING_VENDOR, F.lit(False)))
    return others.unionByName(kept_pending).unionByName(new)


def correct_vendors(
    queue: DataFrame,
    brokers: DataFrame,
    skip_host_codes: Sequence[str] = (),
    country_id: int = CHILE,
) -> DataFrame:
    """Bulk repair of the queued vendors of one country, outside a skip list.

    Repaired rows get the normalised tax id, a phone of ``0`` when blank, the
    broker's region, empty bank fields and no withholding, and go back to
    pending. Other rows are unchanged.
    """
    b = live(brokers).select(
        F.col("broker_id").alias("__bid"), F.col("country_id").alias("__cid"), F.col("region_code").alias("__reg")
    )
    j = queue.join(b, queue["broker_id"] == b["__bid"], "left")
    skip = F.col("host_code").isin(*skip_host_codes) if skip_host_codes else F.lit(False)
    fix = (F.col("__cid") == country_id) & ~skip
    fix = F.coalesce(fix, F.lit(False))
    repaired = {
        "tax_id": cut(chilean_tax_id(F.col("tax_id"), F.col("__cid")), 16),
        "phone": F.when(P.is_blank("phone"), F.lit("0")).otherwise(F.col("phone")),
        "region": F.coalesce(F.trim(F.col("__reg")), F.lit("")),
        "has_payments": F.lit("N"),
        "bank_key": F.lit(""),
        "bank_name": F.lit(""),
        "bank_account": F.lit(""),
        "iban": F.lit(""),
        "bic": F.lit(""),
        "withholding": F.lit(None).cast("string"),
        "status": F.lit(PENDING_VENDOR),
    }
    out = j.withColumns({k: F.when(fix, v).otherwise(F.col(k)) for k, v in repaired.items()})
    return out.withColumn("corrected", fix).drop("__bid", "__cid", "__reg")


# Interface file: records are semicolon-separated fields padded to fixed widths.
HEADER_TAG, GENERAL_TAG, BANK_TAG, COMPANY_TAG, TRAILER_TAG = "01", "PDG", "PDP", "PDS", "EOF"

# (field, width) of each record, in file order; None fields are sent blank.
GENERAL_LAYOUT = [
    ("host_code", 10), (None, 16), ("account_group", 4), (None, 4), ("name", 40), (None, 40), (None, 20),
    ("street", 60), (None, 10), (None, 10), (None, 10), (None, 20), ("postcode", 10), ("town", 40),
    ("country_iso", 3), ("region", 3), ("language", 1), ("phone", 30), (None, 30), (None, 30), ("email", 241),
    ("tax_id", 16), (None, 20), (None, 11), (None, 18), (None, 18), (None, 60), ("natural_person", 1), (None, 1),
    ("branch", 4),
]
BANK_LAYOUT = [
    ("country_iso", 3), ("bank_key", 15), ("bank_name", 60), ("bank_account", 18), ("name", 60),
    (None, 2), (None, 4), ("iban", 34), ("bic", 11),
]
COMPANY_LAYOUT = [
    ("entity", 4), ("host_code", 10), ("ledger_account", 10), ("treasury_group", 10), ("terms", 4),
    ("method", 10), (None, 4), (None, 1), (None, 1), ("email", 50),
]


def _record(tag: str, layout) -> Column:
    parts = [F.lit(tag)]
    for name, width in layout:
        v = F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")
        parts.append(F.rpad(F.substring(v, 1, width), width, " "))
    return F.concat_ws(";", *parts)


def vendor_file_lines(vendors: DataFrame, sender: str, created_at) -> DataFrame:
    """Lines of one interface file, with a sort key ``line_key`` (file order).

    Per vendor (host code and entity) a ``PDG`` general record, a ``PDP``
    bank record when the vendor is paid to an account, and a ``PDS`` company
    record; a header first and a trailer with the vendor count last.
    """
    v = vendors.withColumn("__vid", F.concat_ws("|", "host_code", "entity", "broker_id", "setting_id"))
    body = v.select(
        F.col("__vid"),
        F.array(
            F.struct(F.lit(1).alias("seq"), _record(GENERAL_TAG, GENERAL_LAYOUT).alias("line")),
            F.struct(
                F.lit(2).alias("seq"),
                F.when(F.col("has_payments") == "S", _record(BANK_TAG, BANK_LAYOUT)).alias("line"),
            ),
            F.struct(F.lit(3).alias("seq"), _record(COMPANY_TAG, COMPANY_LAYOUT).alias("line")),
        ).alias("__recs"),
    )
    body = body.select("__vid", F.inline("__recs")).filter(F.col("line").isNotNull())
    body = body.select(F.lit(1).alias("part"), "__vid", "seq", "line")
    count = vendors.select(F.count(F.lit(1)).alias("n"))
    trailer = count.select(
        F.lit(2).alias("part"),
        F.lit("").alias("__vid"),
        F.lit(0).alias("seq"),
        F.concat_ws(";", F.lit(TRAILER_TAG), F.lpad(F.col("n").cast("string"), 10, "0")).alias("line"),
    )
    stamp = F.date_format(F.lit(created_at).cast("timestamp"), "yyyyMMddHHmmss")
    header = count.select(
        F.lit(0).alias("part"),
        F.lit("").alias("__vid"),
        F.lit(0).alias("seq"),
        F.concat_ws(";", F.lit(HEADER_TAG), F.rpad(F.lit(sender), 6, " "), stamp).alias("line"),
    )
    lines = header.unionByName(body).unionByName(trailer)
    return lines.select(F.struct("part", F.col("__vid").alias("vendor"), "seq").alias("line_key"), "line")


def write_vendor_file(lines: DataFrame, path: str) -> None:
    """Write the lines in file order as one text file (a single ordered part)."""
    lines.orderBy("line_key").select("line").coalesce(1).write.mode("errorifexists").text(path)


def read_vendor_file(spark, paths: str | Sequence[str]) -> DataFrame:
    """Regroup interface file records per vendor and check each file's trailer.

    A ``PDP`` record carries no key: it belongs to the ``PDG`` before it in
    the same file, so records are tied to the last general record by line
    order within the file. Returns one row per vendor with its host code,
    name, tax id, bank and company fields, and per file whether the trailer
    count equals the vendors found.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("pos"),
        F.col("value").alias("line"),
    )
    parts = F.split(F.col("line"), ";")
    tagged = raw.withColumns({"tag": parts[0], "f": parts})
    in_file = Window.partitionBy("file").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn(
        "vendor_seq",
        F.sum(F.when(F.col("tag") == GENERAL_TAG, 1).otherwise(0)).over(in_file),
    )

    def field(i: int) -> Column:
        return F.trim(F.col("f")[i])

    gen = tagged.filter(F.col("tag") == GENERAL_TAG).select(
        "file", "vendor_seq", field(1).alias("host_code"), field(3).alias("account_group"),
        field(5).alias("name"), field(15).alias("country_iso"), field(22).alias("tax_id"),
    )
    bank = tagged.filter(F.col("tag") == BANK_TAG).select(
        "file", "vendor_seq", field(2).alias("bank_key"), field(3).alias("bank_name"), field(8).alias("iban")
    )
    comp = tagged.filter(F.col("tag") == COMPANY_TAG).select(
        "file", "vendor_seq", field(1).alias("entity"), field(3).alias("ledger_account"),
        field(5).alias("terms"), field(6).alias("method"),
    )
    vendors = gen.join(bank, ["file", "vendor_seq"], "left").join(comp, ["file", "vendor_seq"], "left")
    trailer = tagged.filter(F.col("tag") == TRAILER_TAG).select(
        "file", F.col("f")[1].cast("bigint").alias("trailer_count")
    )
    found = gen.groupBy("file").agg(F.count(F.lit(1)).alias("vendors_found"))
    checks = found.join(trailer, "file", "full_outer").withColumn(
        "trailer_ok", F.coalesce(F.col("trailer_count") == F.col("vendors_found"), F.lit(False))
    )
    return vendors.join(checks.select("file", "trailer_count", "vendors_found", "trailer_ok"), "file", "left")
