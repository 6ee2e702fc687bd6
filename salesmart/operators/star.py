"""Attaching dimension attributes to fact lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import utc_midnight
from salesmart.operators.joins import hot_keys_by_set
from salesmart.operators.reports import attach_current

# Per dimension: its natural key and the attributes a star join attaches (column, output name).
STAR_ATTRIBUTES: dict[str, tuple[list[str], list[tuple[str, str]]]] = {
    "dim_customer": (["kode_konsumen"], [("nama_konsumen", "nama_konsumen"), ("alamat_konsumen", "alamat_konsumen")]),
    "dim_panel": (["kode_panel"], [("nama_panel", "nama_panel")]),
    "dim_employee_sales": (["kode_sales"], [("nama_sales", "nama_sales")]),
    "dim_pajak": (["pajak"], [("kategori_pajak", "kategori_pajak"), ("persen", "persen")]),
    "dim_kota": (["kode_kota"], [("nama_kota", "nama_kota")]),
    "dim_barang": (
        ["kode_barang", "satuan", "satuan_standart"],
        [("nama_jenis_barang", "nama_jenis_barang"), ("quantity_standart", "units_per_pack")],
    ),
}

STAR_COLUMNS = (
    "unique_key", "tgl_referensi", "kode_konsumen", "nama_konsumen", "alamat_konsumen", "kode_panel", "nama_panel",
    "kode_sales", "nama_sales", "pajak", "kategori_pajak", "persen", "kode_barang", "satuan", "satuan_standart",
    "nama_jenis_barang", "units_per_pack", "kode_kota", "nama_kota", "quantity", "total", "sub_total_net_amount",
    "pajak_amount",
)


def star_join(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact line with the current attributes of all six dimensions.

    Each dimension is matched on its full natural key to its single active row, so no
    line is duplicated or lost. Left joins keep lines with unknown codes. No dimension is
    broadcast by force, because customer and product dimensions grow with the data; hot
    keys (the walk-in customer, best sellers, busy cities), found for all six keys in one
    pass over the fact's key columns, are spread over several tasks.
    """
    hot = hot_keys_by_set(fact, [key for key, _ in STAR_ATTRIBUTES.values()])
    out = fact
    for (name, (key, attrs)), hot_values in zip(STAR_ATTRIBUTES.items(), hot):
        out = attach_current(out, dims[name], key, attrs, hot=hot_values)
    return out.select(*STAR_COLUMNS)


def versions_by_day(days: DataFrame, history: DataFrame) -> DataFrame:
    """Each customer code and day with the version valid then: an as-of join.

    Days and versions of a customer are put in one order of time, and every day takes the
    version last opened before it, unless that had closed again. A customer takes part
    with as many rows as they have days and versions, whatever the number of their lines.
    """
    version = F.struct("nama_konsumen", "alamat_konsumen", "valid_end")
    opened = history.select("kode_konsumen", F.col("valid_start").alias("at"), version.alias("version"), F.lit(None).cast("date").alias("tgl_referensi"))
    asked = days.select("kode_konsumen", utc_midnight(F.col("tgl_referensi")).alias("at"), F.lit(None).cast(opened.schema["version"].dataType).alias("version"), "tgl_referensi")
    # Of equal times the version comes first: it is valid from that midnight on.
    order = Window.partitionBy("kode_konsumen").orderBy("at", F.col("version").isNull())
    latest = F.last("version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timeline = opened.unionByName(asked).withColumn("latest", latest).filter(F.col("tgl_referensi").isNotNull())
    valid = F.when(F.col("latest.valid_end").isNull() | (F.col("at") < F.col("latest.valid_end")), F.col("latest"))
    return timeline.withColumn("latest", valid).select("kode_konsumen", "tgl_referensi", "latest.nama_konsumen", "latest.alamat_konsumen")


def point_in_time_join(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact line with the customer version valid on the line's date.

    A version matches when valid_start <= the line's date at 00:00 UTC < valid_end (an
    open end never closes); versions of one customer do not overlap. Versions are found
    once for each customer and day with lines, then joined to the lines by equality, where
    adaptive execution splits a customer's busy days.
    """
    lines = fact.select("unique_key", "tgl_referensi", "kode_konsumen", "total")
    days = lines.filter("kode_konsumen is not null and tgl_referensi is not null").select("kode_konsumen", "tgl_referensi").distinct()
    joined = lines.join(versions_by_day(days, history), ["kode_konsumen", "tgl_referensi"], "left")
    return joined.select("unique_key", "tgl_referensi", "kode_konsumen", "nama_konsumen", "alamat_konsumen", "total")
