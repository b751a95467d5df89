"""Receipt flow: validation, first loads, classification, collapse, latest state, release."""

import re

import pytest
from pyspark.sql import functions as F

from brokerledger.operators import receipts as R
from brokerledger.plans import receipts as Q

FIELDS = R.RECEIPT_FIELDS


def _row(batch, line, **over):
    """A made-up valid receipt row; keyword arguments replace fields."""
    base = {
        "fecha_datos": "20240315", "cod_operacion": "11010000574", "num_recibo": "556574",
        "tipo_mvto": "13", "desc_mvto": "Movimiento", "num_mvto": "3", "fecha_mvto": "20240315",
        "tipo_recibo": "1", "desc_tipo_recibo": "x", "fecha_efecto_anualidad": "20230706",
        "fecha_situacion": "20240315", "fecha_pago": None, "fecha_cobro": None, "fecha_emision": None,
        "importe_total_recibo": " 000000000100,00", "importe_cobrado": " 000000000100,00",
        "ind_fraccion": "S", "situacion_recibo": "12", "desc_situacion_recibo": "x", "iddivisa": "978",
        "idcompania": "3", "idpais": "116", "num_periodo": "1", "id_formapago": "3",
        "tipo_cambio": "1,000000", "idfiscal_asegurado": "X1", "nombre_empresa": "Empresa Inventada",
        "cod_riesgo": "1", "cod_gravamen": "2", "importe_mvto_riesgo": " 000000000050,00",
        "cod_aval": "34634", "cod_garantia": "10", "num_recibo_real": "556574",
    }
    base.update(over)
    return (batch, line, *[base[f] for f in FIELDS])


def _df(spark, rows):
    schema = "batch_name string, line_no long, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema)


def test_validation_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM leaves methods of more than 8,000 bytes to its interpreter."""
    for checked in (R.quarantine_receipts, R.valid_receipts):
        checked(_df(spark, [_row("f1", 1)])).explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000


def test_dates_must_be_in_the_calendar(spark):
    days = ["20240229", "20000229", "20230430", "", None, "20230229", "19000229", "20230431", "20231301", "20230100", "2023043"]
    rows = [_row("f1", n, fecha_pago=day) for n, day in enumerate(days)]
    got = {r.line_no: r.reason for r in R.quarantine_receipts(_df(spark, rows)).collect()}
    assert [got[n] for n in range(len(days))] == [None] * 5 + ["cast"] * 6


def test_loading_moves_each_row_once(spark, capsys):
    R.new_receipt_rows(_df(spark, [_row("f1", 1), _row("f2", 1)])).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_reasons_follow_rule_order(spark):
    rows = [
        _row("f1", 1),
        _row("f1", 2, cod_operacion=" ", fecha_mvto="2023-01-05"),
        _row("f1", 3, fecha_mvto="2023-01-05"),
        _row("f1", 4, importe_cobrado="1.000,50"),
        _row("f1", 5, fecha_mvto="20230231"),
        _row("f1", 6, fecha_pago=None, importe_total_recibo="-000000000035,20"),
        _row("f1", 7, num_recibo_real="1.2.3"),
    ]
    got = {r.line_no: r.reason for r in R.quarantine_receipts(_df(spark, rows)).collect()}
    assert got == {1: None, 2: "required", 3: "date", 4: "cast", 5: "cast", 6: None, 7: "cast"}


def test_first_file_loads_and_null_keys_always_load(spark):
    rows = [
        _row("f1", 1), _row("f1", 2),  # exact repeat inside one file
        _row("f1", 3, desc_mvto="other"),  # same key, other text: loads too
        _row("f2", 1),  # already loaded by f1
        _row("f1", 4, cod_gravamen=None), _row("f2", 2, cod_gravamen=None),  # NULL key loads twice
    ]
    loaded = R.new_receipt_rows(R.valid_receipts(_df(spark, rows)))
    got = sorted((r.batch_name, r.line_no) for r in loaded.collect())
    assert got == [("f1", 1), ("f1", 3), ("f1", 4), ("f2", 2)]


def test_narrow_loading_tells_copies_by_the_whole_row(spark):
    """Rows that are equal in the wanted columns are copies only if all their fields agree."""
    rows = [
        _row("f1", 1, desc_mvto="ab", desc_tipo_recibo="c"),
        _row("f1", 2, desc_mvto="a", desc_tipo_recibo="bc"),
        _row("f1", 3, desc_mvto="", desc_tipo_recibo="c"),
        _row("f1", 4, desc_mvto=None, desc_tipo_recibo="c"),
        _row("f1", 5, desc_mvto="ab", desc_tipo_recibo="c"),
        _row("f2", 1, desc_mvto="ab", desc_tipo_recibo="c"),
    ]
    loaded = R.new_receipt_rows(_df(spark, rows), ["batch_name", "line_no"])
    assert sorted(tuple(r) for r in loaded.collect()) == [("f1", 1), ("f1", 2), ("f1", 3), ("f1", 4)]


def test_narrow_loading_sorts_only_the_wanted_columns(spark, capsys):
    rows = _df(spark, [_row("f1", 1)])
    R.new_receipt_rows(rows, R.RELEASE_FIELDS).explain("formatted")
    ranked = re.findall(r"\) Window\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert ranked and not any("nombre_empresa" in columns for columns in ranked)


def test_collapse_does_not_sum_amounts(spark):
    rows = [_row("f1", 1, cod_riesgo="1"), _row("f1", 2, cod_riesgo="2")]
    out = R.collapse_receipt_movements(R.valid_receipts(_df(spark, rows))).collect()
    assert len(out) == 1 and str(out[0].total_amount) == "100.00" and out[0].line_count == 2


def test_parked_collection_released_by_later_file(spark):
    rows = [
        _row("f1", 1, tipo_mvto="13", situacion_recibo="12"),
        _row("f2", 1, tipo_mvto="15", situacion_recibo="22", num_recibo="999", num_mvto="4"),
        _row("f1", 2, tipo_mvto="13", situacion_recibo="12", cod_riesgo="7"),
        _row("f2", 2, tipo_mvto="15", situacion_recibo="21", cod_riesgo="7", num_mvto="5"),
    ]
    rel = {r.line_no: r for r in R.release_parked(R.valid_receipts(_df(spark, rows))).collect()}
    assert rel[1].released_batch == "f2" and rel[1].issue_line_no == 1
    assert rel[2].released_batch is None


def test_parking_age_counts_days_to_last_file(spark, tables):
    age = Q.receipt_parking_age(spark, tables)
    rel = Q.release_parked(spark, tables)
    assert age.count() == rel.filter(F.col("released_batch").isNull()).count()
    assert age.filter("age_days < 0 or file_date is null").count() == 0


def test_number_rules_hold_for_each_field(spark):
    # Made-up values of one optional number field; all other fields are fine.
    wanted = {
        None: None, "7": None, "7.": None, ".5": None, "": "cast", ".": "cast", "1.2.3": "cast",
        "1;2": "number", "7\n": "number", "+7": "number", "-7": "number",
    }
    fields = {c: "20240101" if c in R.DATE_FIELDS else "1" for c in R.RECEIPT_FIELDS if c != "cod_gravamen"}
    raw = spark.createDataFrame([(v,) for v in wanted], "cod_gravamen string")
    raw = raw.withColumns({c: F.lit(v) for c, v in fields.items()})
    assert {r.cod_gravamen: r.reason for r in R.quarantine_receipts(raw).collect()} == wanted
