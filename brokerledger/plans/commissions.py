"""Named queries of the commission flow, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Queries that run the whole job write their outputs to a fresh folder under
the cluster's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.operators import commissions as C
from brokerledger.operators import policyholders as PH
from brokerledger.plans import commission_job as job
from brokerledger.sources.store import TableStore, new_run_dir
from brokerledger.sources.tables import read_table

LINE_COLUMNS = ["batch_name", "line_no", "line"]


def _lines(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "commission_lines", LINE_COLUMNS)


def _brokers(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "brokers")


def _holders(spark, tables_dir) -> DataFrame:
    feed = read_table(
        spark, tables_dir, "policyholder_feed",
        ["batch_name", "line_no", "num_poliza", "idmodalidad", "tomador", "estado"],
    )
    return PH.merged_policyholders(PH.classify_policyholder_rows(feed))


def read_commission_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every full-width commission line sliced into its 22 typed fields; short lines are written as rejects."""
    decoded, rejects = C.read_commission_feed(_lines(spark, tables_dir))
    store = TableStore(spark, new_run_dir(spark, "commission-feed"))
    store.overwrite("commission_rejects", rejects)
    return decoded


def eligible_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent (``ENVIADA``) or not applicable (``NO_APLICA``) per full-width line."""
    decoded, _ = C.read_commission_feed(_lines(spark, tables_dir))
    return C.eligible_commissions(decoded).select(
        "batch_name", "line_no", "commission_type", "movement_type", "status"
    )


def correct_commission_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line country replaced by the broker's Spanish or Chilean country."""
    decoded, _ = C.read_commission_feed(_lines(spark, tables_dir))
    fixed = C.correct_country(decoded.select("batch_name", "line_no", "country_id", "broker_code", "sub_code"),
                              _brokers(spark, tables_dir))
    return fixed.select("batch_name", "line_no", "country_id", "corrected")


def commission_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One staged service-commission transaction per sent line, written with its broker assignment beside it."""
    sent = C.sent_lines(_lines(spark, tables_dir))
    store = TableStore(spark, new_run_dir(spark, "commission-staging"))
    store.overwrite("commission_assignments", C.commission_assignments(sent))
    return store.overwrite("commission_transactions", C.commission_transactions(sent))


def commission_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged transaction assigned fully to its broker position."""
    return C.commission_assignments(C.sent_lines(_lines(spark, tables_dir)))


def settlement_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement header computed without writing anything."""
    return C.settlement_header(C.sent_lines(_lines(spark, tables_dir)), _brokers(spark, tables_dir))


HEADER_COLUMNS = [
    "batch_name",
    "broker_code",
    "sub_code",
    "close_month",
    "currency",
    "broker_name",
    "settlement_date",
    "collected_amount",
    "collected_commission",
    "line_count",
]


def _run(spark, tables_dir, label) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, new_run_dir(spark, label))
    header = job.run_commission_job(
        _lines(spark, tables_dir),
        _brokers(spark, tables_dir),
        read_table(spark, tables_dir, "ref_codes"),
        read_table(spark, tables_dir, "periods"),
        _holders(spark, tables_dir),
        store,
    )
    return store, header


def process_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole monthly commission job over every file; returns the settlement header."""
    _store, header = _run(spark, tables_dir, "commissions")
    return header.select(*HEADER_COLUMNS)


def rerun_commission_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every file, then each file again; the header must equal a single run."""
    store, _ = _run(spark, tables_dir, "commission-rerun")
    header = job.rerun_each_batch(
        _lines(spark, tables_dir),
        _brokers(spark, tables_dir),
        read_table(spark, tables_dir, "ref_codes"),
        read_table(spark, tables_dir, "periods"),
        _holders(spark, tables_dir).checkpoint(),  # merged once for all files
        store,
    )
    return header.select(
        "batch_name", "broker_code", "sub_code", "close_month", "currency",
        "collected_amount", "collected_commission", "line_count",
    )


def settlement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header id of every sent line; ids run 1..H over the headers."""
    sent = C.sent_lines(_lines(spark, tables_dir))
    header = C.settlement_header(sent, _brokers(spark, tables_dir))
    ids = C.assign_settlement_ids(header.select(*C.HEADER_KEY))
    return C.line_settlement_ids(sent, ids).select("batch_name", "line_no", "settlement_id")


def settlement_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled settlement line per sent line, with its header's id."""
    lines = _lines(spark, tables_dir)
    brokers = _brokers(spark, tables_dir)
    decoded = C.decode_lines(C.distinct_batch_lines(C.split_short_lines(lines)[0]))
    sent = C.correct_country(decoded, brokers).filter(C.is_sent()).drop("corrected")
    header = C.settlement_header(sent, brokers)
    ids = C.assign_settlement_ids(header.select(*C.HEADER_KEY))
    months = C.assign_period(C.close_months(lines), read_table(spark, tables_dir, "periods"))
    return C.settlement_detail(
        C.line_settlement_ids(sent, ids),
        brokers,
        read_table(spark, tables_dir, "ref_codes"),
        _holders(spark, tables_dir),
        months,
    )


def enrich_commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement lines with broker, entity, product line and policyholder."""
    return settlement_detail(spark, tables_dir).select(
        "batch_name", "line_no", "broker_code", "sub_code", "broker_name", "position_id",
        "country_id", "entity", "product_line", "policy_number", "holder_name",
    )


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commission-type and movement-type names of every sent line."""
    sent = C.sent_lines(_lines(spark, tables_dir))
    return C.label_codes(sent).select(
        "batch_name", "line_no", "commission_type", "commission_type_label",
        "movement_type", "movement_type_label",
    )


def settlement_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected sums by month and currency with month subtotals and a grand total."""
    return C.settlement_cube(settlement_header(spark, tables_dir))


def settlement_report_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 headers by collected commission, in a fixed order."""
    return C.report_page(settlement_header(spark, tables_dir), size=1000)


def assign_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live monthly period lying within each close month."""
    return C.assign_period(C.close_months(_lines(spark, tables_dir)), read_table(spark, tables_dir, "periods"))


def query_cube(
    spark: SparkSession,
    tables_dir: str,
    dimensions: Sequence[str] = ("company", "commission_type", "country_id"),
    measures: Sequence[str] = C.CUBE_MEASURES,
) -> DataFrame:
    """Sent commission lines summed by any dimensions and measures, from totals stored per file."""
    store = TableStore(spark, new_run_dir(spark, "commission-totals"))
    totals = job.store_totals(_lines(spark, tables_dir), _brokers(spark, tables_dir), store)
    return C.query_cube(totals, dimensions, measures)


def name_matches(pattern: str | None) -> Column:
    """Whether a file's whole name matches: ``%`` is any text, ``_`` one character; no pattern matches all."""
    wild = {"%": ".*", "_": "."}
    body = "".join(wild.get(c) or re.escape(c) for c in (pattern or "").strip())
    return F.col("batch_name").rlike(rf"(?s)\A{body}\z") if body else F.lit(True)


def select_batches(spark: SparkSession, tables_dir: str, pattern: str | None = "%COMRM_PRD_202403%") -> DataFrame:
    """The settlement report after the files that match ``pattern`` are settled again; other files stay untouched."""
    store, header = _run(spark, tables_dir, "commission-selection")
    chosen = _lines(spark, tables_dir).filter(name_matches(pattern))
    if not chosen.isEmpty():
        header = job.run_commission_job(
            chosen,
            _brokers(spark, tables_dir),
            read_table(spark, tables_dir, "ref_codes"),
            read_table(spark, tables_dir, "periods"),
            _holders(spark, tables_dir),
            store,
        )
    return header.select(
        *C.HEADER_KEY, "collected_amount", "collected_commission", "line_count", name_matches(pattern).alias("rebuilt")
    )
