"""The warehouse's dimensions: six versioned ones, packaging and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import calendar as cal
from salesmart.functions.keys import surrogate_key, tax_percent, units_per_pack, version_key
from salesmart.operators.scd2 import DimensionSpec

DIM_CUSTOMER = DimensionSpec(
    name="dim_customer",
    attributes=(("kode_konsumen", "kode_konsumen"), ("nama_konsumen", "nama_konsumen"), ("alamat_konsumen", "alamat_konsumen")),
    key=("kode_konsumen",),
    tracked=("nama_konsumen", "alamat_konsumen"),
    required="kode_konsumen",
    description="customers by code; a name or address change opens a version",
)

DIM_BARANG = DimensionSpec(
    name="dim_barang",
    attributes=(
        ("natural_id", lambda: surrogate_key("kode_barang", "satuan", "satuan_standart")),
        ("kode_barang", "kode_barang"),
        ("nama_jenis_barang", "nama_jenis_barang"),
        ("satuan", "satuan"),
        ("satuan_standart", "satuan_standart"),
        ("quantity_standart", lambda: units_per_pack("quantity_standart", "quantity")),
    ),
    key=("kode_barang", "satuan", "satuan_standart"),
    tracked=("nama_jenis_barang",),
    required="kode_barang",
    description="products by code, sold unit and standard unit; carries units per pack",
)

DIM_EMPLOYEE_SALES = DimensionSpec(
    name="dim_employee_sales",
    attributes=(("kode_sales", "kode_sales"), ("nama_sales", "nama_sales")),
    key=("kode_sales",),
    tracked=("nama_sales",),
    required="kode_sales",
    description="salespeople by code",
)

DIM_KOTA = DimensionSpec(
    name="dim_kota",
    attributes=(("kode_kota", "kode_kota"), ("nama_kota", "nama_kota")),
    key=("kode_kota",),
    tracked=("nama_kota",),
    required="kode_kota",
    description="cities by code, OTHER included",
)

DIM_PAJAK = DimensionSpec(
    name="dim_pajak",
    attributes=(
        ("pajak", "pajak"),
        ("kategori_pajak", "kategori_pajak"),
        ("persen", lambda: tax_percent(F.col("pajak_amount"), F.col("sub_total_net_amount"))),
    ),
    key=("pajak",),
    tracked=("kategori_pajak",),
    required="pajak",
    description="tax codes; a category change opens a version, a rate change alone does not",
)

DIM_PANEL = DimensionSpec(
    name="dim_panel",
    attributes=(("kode_panel", "kode_panel"), ("nama_panel", "nama_panel")),
    key=("kode_panel",),
    tracked=("nama_panel",),
    required="kode_panel",
    description="sales channels by code, OTHER included",
)

DIMENSIONS: dict[str, DimensionSpec] = {
    s.name: s for s in (DIM_CUSTOMER, DIM_BARANG, DIM_EMPLOYEE_SALES, DIM_KOTA, DIM_PAJAK, DIM_PANEL)
}


def dim_barang_kemasan(lines: DataFrame) -> DataFrame:
    """Packaging: per (product, sold unit, product name) the line with the highest no_urut.

    Gives that line's pack size (standard units per sold unit) and unit price. `id`
    hashes product and both units, so it can repeat across rows; `sgt_key` hashes the grain.
    """
    grain = ["kode_barang", "satuan", "nama_jenis_barang"]
    w = Window.partitionBy(*grain).orderBy(F.col("no_urut").desc_nulls_first(), F.col("unique_key").desc_nulls_first())
    newest = (
        lines.filter(F.col("kode_barang").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
    )
    return newest.select(
        version_key(grain, F.lit("")).alias("sgt_key"),
        surrogate_key("kode_barang", "satuan", "satuan_standart").alias("id"),
        "no_urut",
        "kode_barang",
        "nama_jenis_barang",
        "satuan",
        "satuan_standart",
        units_per_pack("quantity_standart", "quantity").alias("quantity_standart"),
        "harga_unit",
    )


CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from start to end, both included, as `date_day`.

    Built from `spark.range`, so the days are generated in parallel, not on the driver.
    """
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))


def calendar_attributes(df: DataFrame) -> DataFrame:
    """Neighbouring days, the same day a year (and 364 days) earlier, Sunday-based and ISO
    weeks, and the bounds of week, month, quarter and year of `date_day`."""
    d = F.col("date_day")
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    iso_week_start = F.date_sub(d, F.weekday(d))
    return df.select(
        "*",
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        F.add_months(d, -12).alias("prior_year_date_day"),
        F.date_sub(d, 364).alias("prior_year_over_year_date_day"),
        F.dayofweek(d).alias("day_of_week"),
        (F.weekday(d) + 1).alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.weekofyear(d).alias("iso_week_of_year"),
        iso_week_start.alias("iso_week_start_date"),
        F.date_add(iso_week_start, 6).alias("iso_week_end_date"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end_date"),
    )


def calendar_labels(df: DataFrame) -> DataFrame:
    """Indonesian month name and day name of `date_day`."""
    d = F.col("date_day")
    return df.withColumns({"month_name_id": cal.month_name_id(d), "day_of_week_name_id": cal.day_name_id(d)})


def workday_flag(df: DataFrame) -> DataFrame:
    """is_workday: every day but Sunday; Saturday works and there is no holiday list."""
    return df.withColumn("is_workday", cal.is_workday(F.col("date_day")))


def calendar_sorted(df: DataFrame) -> DataFrame:
    return df.orderBy("date_day")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day from start to end, both included, ordered by day,
    with Indonesian labels and the workday flag (4,018 rows by default)."""
    return calendar_sorted(workday_flag(calendar_labels(calendar_attributes(date_spine(spark, start, end)))))
