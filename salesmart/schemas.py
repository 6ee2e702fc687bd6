"""Declared schemas of every layer.

The back office exports each sales line as one flat row of 48 columns. Nothing in the
warehouse infers a schema: sources are read with the declarations below, and every
later layer is built from explicit casts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = "decimal(20,4)"
PERCENT = "decimal(8,4)"


@dataclass(frozen=True)
class ExportColumn:
    """One export column and the staging rule that cleans it.

    rule is 'text' (trim, blank to NULL), 'upper' (text, then upper-case),
    'number' (trim, drop commas, cast) or 'date' (day/month/four-digit year).
    default replaces a NULL after cleaning; in_fact marks the fact's columns.
    """

    source: str
    source_type: str
    name: str
    type: str
    rule: str
    default: str | None = None
    in_fact: bool = True


# The 48 export columns in export order, with their staging name, type and rule.
EXPORT_COLUMNS: tuple[ExportColumn, ...] = (
    ExportColumn("no_urut", "float", "no_urut", "bigint", "number", in_fact=False),
    ExportColumn("ref", "string", "ref", "string", "text"),
    ExportColumn("tgl_ref", "string", "tgl_referensi", "date", "date"),
    ExportColumn("no_ref", "string", "no_referensi", "string", "text"),
    ExportColumn("no_dok_ref", "string", "no_dokumen_referensi", "string", "text"),
    ExportColumn("kode_cust", "string", "kode_konsumen", "string", "text"),
    ExportColumn("nama_cust", "string", "nama_konsumen", "string", "upper", in_fact=False),
    ExportColumn("alamat_cust", "string", "alamat_konsumen", "string", "upper", in_fact=False),
    ExportColumn("kode_panel", "string", "kode_panel", "string", "text", "OTHER"),
    ExportColumn("nama_panel", "string", "nama_panel", "string", "upper", "OTHER", in_fact=False),
    ExportColumn("kode_sales", "string", "kode_sales", "string", "text"),
    ExportColumn("nama_sales", "string", "nama_sales", "string", "upper", in_fact=False),
    ExportColumn("keterangan", "string", "keterangan", "string", "upper", "N/A"),
    ExportColumn("pajak", "string", "pajak", "string", "text"),
    ExportColumn("kategori_pjk", "string", "kategori_pajak", "string", "text", in_fact=False),
    ExportColumn("kode_barang", "string", "kode_barang", "string", "text"),
    ExportColumn("nama_jns_brg", "string", "nama_jenis_barang", "string", "upper", "N/A", in_fact=False),
    ExportColumn("ket_ref", "string", "keterangan_referensi", "string", "upper"),
    ExportColumn("qty", "float", "quantity", "int", "number"),
    ExportColumn("sat", "string", "satuan", "string", "text"),
    ExportColumn("qty_std", "float", "quantity_standart", "int", "number"),
    ExportColumn("sat_std", "string", "satuan_standart", "string", "text"),
    ExportColumn("harga", "float", "harga", MONEY, "number"),
    ExportColumn("harga_sbl", "string", "harga_sebelum", MONEY, "number"),
    ExportColumn("harga_unit_mu", "string", "harga_unit", MONEY, "number"),
    ExportColumn("total_mu", "string", "total", MONEY, "number"),
    ExportColumn("disc_1_pct", "float", "diskon_1_persen", PERCENT, "number"),
    ExportColumn("disc_1_mu", "string", "diskon_1_amount", MONEY, "number"),
    ExportColumn("disc_2_pct", "float", "diskon_2_persen", PERCENT, "number"),
    ExportColumn("disc_2_mu", "string", "diskon_2_amount", MONEY, "number"),
    ExportColumn("disc_3_pct", "float", "diskon_3_persen", PERCENT, "number"),
    ExportColumn("disc_3_mu", "float", "diskon_3_amount", MONEY, "number"),
    ExportColumn("disc_4_mu", "float", "diskon_4_amount", MONEY, "number"),
    ExportColumn("disc_5_pct", "float", "diskon_5_persen", PERCENT, "number"),
    ExportColumn("disc_5_mu", "float", "diskon_5_amount", MONEY, "number"),
    ExportColumn("disc_6_mu", "float", "diskon_6_amount", MONEY, "number"),
    ExportColumn("subtot_disc_mu", "string", "sub_total_diskon_amount", MONEY, "number"),
    ExportColumn("subtot_mu", "string", "sub_total_amount", MONEY, "number"),
    ExportColumn("hrg_unit_riil_mu", "string", "harga_unit_rill_amount", MONEY, "number"),
    ExportColumn("total_riil_mu", "string", "total_riil_amount", MONEY, "number"),
    ExportColumn("subtot_disc_riil_mu", "string", "sub_total_diskon_riil_amount", MONEY, "number"),
    ExportColumn("subtot_riil_mu", "string", "sub_total_riil_amount", MONEY, "number"),
    ExportColumn("disc_akh_mu", "float", "diskon_akhir_amount", MONEY, "number"),
    ExportColumn("subtot_net_mu", "string", "sub_total_net_amount", MONEY, "number"),
    ExportColumn("pjk_mu", "string", "pajak_amount", MONEY, "number"),
    ExportColumn("subtot_net_pjk_mu", "string", "sub_total_net_pajak_amount", MONEY, "number"),
    ExportColumn("kode_kota", "string", "kode_kota", "string", "text", "OTHER"),
    ExportColumn("nama_kota", "string", "nama_kota", "string", "upper", "OTHER", in_fact=False),
)

EXPORT_NAMES = tuple(c.source for c in EXPORT_COLUMNS)
STAGED = {c.name: c for c in EXPORT_COLUMNS}
BY_SOURCE = {c.source: c for c in EXPORT_COLUMNS}

_SPARK_TYPES = {
    "float": T.FloatType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    MONEY: T.DecimalType(20, 4),
    PERCENT: T.DecimalType(8, 4),
}


def spark_type(name: str) -> T.DataType:
    if name not in _SPARK_TYPES and name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SPARK_TYPES[name]


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in fields])


SRC_FIELDS = [(c.source, c.source_type) for c in EXPORT_COLUMNS]
RAW_FIELDS = [("unique_key", "string"), *SRC_FIELDS, ("load_at", "timestamp")]
STG_FIELDS = [("unique_key", "string")] + [(c.name, c.type) for c in EXPORT_COLUMNS] + [("load_at", "timestamp")]

SRC_SCHEMA = struct(SRC_FIELDS)
RAW_SCHEMA = struct(RAW_FIELDS)
STG_SCHEMA = struct(STG_FIELDS)

TARGETS_SCHEMA = struct(
    [("kode_sales", "string"), ("target_month", "date"), ("target_amount", MONEY), ("set_at", "timestamp")]
)

# The fact keeps codes and amounts; ref moves behind the delivery-note number.
_FACT_HEAD = ["unique_key", "tgl_referensi", "no_referensi", "no_dokumen_referensi", "ref"]
FACT_COLUMNS: tuple[str, ...] = tuple(
    _FACT_HEAD + [c.name for c in EXPORT_COLUMNS if c.in_fact and c.name not in _FACT_HEAD]
)
FACT_SCHEMA = struct([(n, "string" if n == "unique_key" else STAGED[n].type) for n in FACT_COLUMNS])

MONEY_COLUMNS = tuple(c.name for c in EXPORT_COLUMNS if c.type in (MONEY, PERCENT))
