"""Cleaning rules of the staging relation, on hand-made rows and against DuckDB."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from salesmart.functions.cleaning import clean_text, parse_date, parse_float, parse_number
from salesmart.functions.keys import surrogate_key, tax_percent, units_per_pack
from salesmart.operators.staging import invalid_values, stage_sales
from salesmart.plans.inputs import STAGED_RAW_SQL
from salesmart.schemas import EXPORT_COLUMNS, STG_SCHEMA
from salesmart.sources.tables import read_raw


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_text_trims_spaces_only_and_blanks_to_null(spark):
    out = one_column(spark, ["  toko a ", "   ", "\ttab ", None], "string", lambda c: clean_text(c, upper=True))
    assert out == ["TOKO A", None, "\tTAB", None]


def test_decimal_numbers(spark):
    values = [" 1,234,567.50 ", "1.23455", "-1.23455", "1.234,56", "", "abc", "NaN", None, "1e3", "12.345.678", "-"]
    out = one_column(spark, values, "string", lambda c: parse_number(c, "decimal(20,4)"))
    assert out == [Decimal("1234567.5000"), Decimal("1.2346"), Decimal("-1.2346"), Decimal("1.2346"),
                   None, None, None, None, Decimal("1000.0000"), None, None]


def test_decimal_overflow_is_null(spark):
    assert one_column(spark, ["10000", "9999.99994"], "string", lambda c: parse_number(c, "decimal(8,4)")) == [
        None, Decimal("9999.9999")]


def test_float_reads_through_its_shortest_text(spark):
    out = one_column(spark, [12345.67, 29149.0625], "float", lambda c: parse_number(c.cast("string"), "decimal(20,4)"))
    assert out == [Decimal("12345.6700"), Decimal("29149.0620")]


def test_integers_must_be_whole(spark):
    out = one_column(spark, [12.0, 1.5, 16777217.0, None], "float", lambda c: parse_number(c.cast("string"), "int"))
    assert out == [12, None, 16777216, None]
    assert one_column(spark, ["12.0", "1e6", "3000000000"], "string", lambda c: parse_number(c, "int")) == [12, 1000000, None]


def test_dates(spark):
    values = [" 08/05/2025 ", "8/5/2025", "", "31/02/2025", "08/05/25", "08/05/2025 10:00", "2025-05-12", "29/02/2024"]
    out = one_column(spark, values, "string", parse_date)
    d = dt.date
    assert out == [d(2025, 5, 8), d(2025, 5, 8), None, None, None, None, None, d(2024, 2, 29)]


def test_defaults_after_cleaning(spark):
    row = stage_sales(raw_rows(spark, [{"kode_kota": "  ", "nama_jns_brg": None, "kode_panel": "", "keterangan": " "}])).first()
    assert (row.kode_kota, row.nama_kota, row.nama_jenis_barang, row.kode_panel, row.keterangan) == (
        "OTHER", "KOTA A", "N/A", "OTHER", "N/A")


def test_surrogate_key(spark):
    df = spark.createDataFrame([("B1", "BOX", "PCS"), ("B1", None, "PCS"), ("B1", "PCS", None)], "a string, b string, c string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b", "c")).collect()]
    assert keys[0] == "2a785fc747707a254090d4a8fbf4fd43"
    assert len(set(keys)) == 3


def test_units_per_pack_truncates_toward_zero(spark):
    df = spark.createDataFrame([(24, 2), (7, 2), (-7, 2), (7, 0), (None, 2)], "quantity_standart int, quantity int")
    assert [r[0] for r in df.select(units_per_pack()).collect()] == [12, 3, -3, None, None]


def test_tax_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("109.999"), Decimal("1000")), (Decimal("105"), Decimal("1000")), (Decimal("-105"), Decimal("1000")),
         (Decimal("5"), Decimal("0"))], "t decimal(20,4), n decimal(20,4)")
    assert [r[0] for r in df.select(tax_percent(F.col("t"), F.col("n"))).collect()] == [11, 11, -11, None]


def test_all_48_columns_land_in_their_own_place(spark):
    """One row whose 48 values all differ: a swapped column would show."""
    row = {}
    for i, c in enumerate(EXPORT_COLUMNS, start=1):
        if c.rule == "date":
            row[c.source] = "09/05/2025"
        elif c.source_type == "float":
            row[c.source] = float(i)
        elif c.rule == "number":
            row[c.source] = f"{i}.5"
        else:
            row[c.source] = f"v{i}"
    staged = stage_sales(raw_rows(spark, [row])).first().asDict()
    for i, c in enumerate(EXPORT_COLUMNS, start=1):
        got = staged[c.name]
        if c.rule == "date":
            assert got == dt.date(2025, 5, 9)
        elif c.source_type == "float":
            assert got == i, c.name
        elif c.rule == "number":
            assert got == Decimal(f"{i}.5"), c.name
        else:
            assert got == (f"v{i}".upper() if c.rule == "upper" else f"v{i}"), c.name
    assert list(staged) == STG_SCHEMA.fieldNames()


def test_invalid_values_reports_only_failed_present_cells(spark):
    df = raw_rows(spark, [
        {"no_urut": 1.0, "total_mu": "#N/A", "qty": 1.5, "tgl_ref": "31/06/2025"},
        {"no_urut": 2.0, "total_mu": "1.234,5600", "harga_sbl": "   ", "disc_1_mu": None},
    ])
    got = sorted(tuple(r) for r in invalid_values(df).collect())
    assert got == [("k1", "qty", "1.5"), ("k1", "tgl_ref", "31/06/2025"), ("k1", "total_mu", "#N/A")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staging_matches_duckdb(spark, tables_root, folder):
    path = f"{tables_root}/{folder}/raw_sales.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW raw_sales AS SELECT * FROM '{path}'")
    cols = [c.name for c in EXPORT_COLUMNS]
    expected = {r[0]: r[1:] for r in con.sql(f"SELECT unique_key, {', '.join(cols)} FROM ({STAGED_RAW_SQL})").fetchall()}
    got = {r[0]: tuple(r[1:]) for r in stage_sales(read_raw(spark, path)).select("unique_key", *cols).collect()}
    assert got.keys() == expected.keys()
    mismatched = [k for k in got if got[k] != expected[k]]
    assert not mismatched, mismatched[:3]


def test_only_whole_number_text_is_an_integer(spark):
    texts = ["12\n", "1e-20", "1.0000000000000000000000001", "12.000", "1.2e1", "-7", "+8.", "9007199254740993", ".0", "1.5e0"]
    got = one_column(spark, texts, "string", lambda c: parse_number(c, "bigint"))
    assert got == [None, None, None, 12, 12, -7, 8, 9007199254740993, 0, None]


@pytest.mark.parametrize("target", ["decimal(20,4)", "decimal(8,4)", "int", "bigint"])
def test_floats_read_like_their_text(spark, target):
    values = [0.0, -0.0, 7.0, -9999.0, 10000.0, 0.1, 12345.67, 16777215.0, 16777216.0, 123456789.0, 3e9, 1e30, float("nan"), float("inf"), None]
    read = one_column(spark, values, "float", lambda c: parse_float(c, target))
    assert read == one_column(spark, values, "float", lambda c: parse_number(c.cast("string"), target))
    assert read[2] == 7


def test_decimals_take_no_other_digits_or_control_characters(spark):
    values = ["\t5", "5\n", "٥", "5٥", "5 ", "1e2", "+.5", "5.", "NaN", "-", ""]
    read = one_column(spark, values, "string", lambda c: parse_number(c, "decimal(8,4)"))
    assert read == [None, None, None, None, 5, 100, Decimal("0.5"), 5, None, None, None]
