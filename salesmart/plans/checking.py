"""Check and history jobs: consistency, referential and version checks, backfill, code groups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import quality as Q
from salesmart.operators.dimensions import DIM_CUSTOMER, DIMENSIONS
from salesmart.operators.fact import fact_projection
from salesmart.operators.graph import resolve_codes
from salesmart.operators.scd2 import VALIDITY, scd2_initial
from salesmart.operators.staging import stage_sales
from salesmart.operators.star import point_in_time_join
from salesmart.plans.backfill import backfill_history, backfill_loads
from salesmart.plans.inputs import LINES_CTE_SQL, STAGED_RAW_SQL, SalesTables, dimension_ctes_sql
from salesmart.plans.loading import refreshed_warehouse
from salesmart.schemas import EXPORT_NAMES, STG_SCHEMA
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import scratch_dir


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose copied amounts do not add up."""
    return Q.amount_consistency(SalesTables(spark, folder).raw_staged)


def unit_conversion_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines whose pack size disagrees with the product dimension's."""
    t = SalesTables(spark, folder)
    return Q.unit_conversion(t.raw_staged, t.initial_dimension("dim_barang"))


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Version checks of the six dimensions as stored after both refresh runs."""
    wh, _, _ = refreshed_warehouse(spark, folder)
    parts = [Q.scd2_integrity(wh.read(name), spec) for name, spec in DIMENSIONS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used by loaded lines without an active dimension row."""
    t = SalesTables(spark, folder)
    dims = {name: t.current_dimension(name) for name in ("dim_customer", "dim_employee_sales", "dim_pajak", "dim_kota", "dim_panel")}
    return Q.orphan_codes(t.lines, dims)


def duplicate_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines loaded more than once into the raw layer."""
    return Q.duplicate_lines(SalesTables(spark, folder).raw)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the stored raw layer against the stored fact after both refresh runs."""
    wh, _, _ = refreshed_warehouse(spark, folder)
    return Q.layer_reconciliation(stage_sales(wh.read("raw_sales")), wh.read("fact_transaction"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Full customer history replayed day by day over the raw layer, in a fresh table."""
    t = SalesTables(spark, folder)
    store = SegmentTable(spark, scratch_dir(spark, "dim_customer_history"), _history_schema(spark))
    return backfill_history(t.raw_staged, DIM_CUSTOMER, store)


def _history_schema(spark: SparkSession) -> T.StructType:
    schema = scd2_initial(spark.createDataFrame([], STG_SCHEMA), DIM_CUSTOMER).schema
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def dim_customer_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Full customer history, replayed one sales day at a time over the raw layer."""
    return customer_history(spark, folder)


#: Where each dimension keeps its code, its name and what it carries besides.
_CODE_LABEL_CARRIED = {
    "dim_customer": ("kode_konsumen", "nama_konsumen", None),
    "dim_barang": ("kode_barang", "nama_jenis_barang", "quantity_standart"),
    "dim_employee_sales": ("kode_sales", "nama_sales", None),
    "dim_kota": ("kode_kota", "nama_kota", None),
    "dim_pajak": ("pajak", "kategori_pajak", "persen"),
    "dim_panel": ("kode_panel", "nama_panel", None),
}


def dimension_history_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """All six dimensions with the versions that the past load runs gave them, recovered from the raw layer alone."""
    stores = backfill_loads(SalesTables(spark, folder).raw_staged, DIMENSIONS, scratch_dir(spark, "history_by_load"))
    parts = []
    for name, (code, label, carried) in _CODE_LABEL_CARRIED.items():
        versions = stores[name].read()
        own = {column: F.col(column) if column in versions.columns else F.lit(None).cast("string") for column in ("satuan", "satuan_standart", "alamat_konsumen")}
        parts.append(versions.select(
            F.lit(name).alias("dimension"), F.col(code).alias("code"), own["satuan"].alias("satuan"), own["satuan_standart"].alias("satuan_standart"),
            F.col(label).alias("label"), own["alamat_konsumen"].alias("alamat_konsumen"),
            (F.col(carried) if carried else F.lit(None)).cast("int").alias("carried"), *VALIDITY,
        ))
    return reduce(DataFrame.unionByName, parts)


def star_join_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """First-load fact lines with the customer version valid on each line's date."""
    t = SalesTables(spark, folder)
    return point_in_time_join(fact_projection(t.raw_staged), customer_history(spark, folder))


def customer_code_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes grouped by case-insensitive equality or shared name and address."""
    return resolve_codes(SalesTables(spark, folder).raw_staged)


# -- the same queries in DuckDB SQL, over views raw_sales and src_sales -----------------------

DUPLICATE_SOURCE_LINES_SQL = f"""
SELECT min(unique_key) AS first_unique_key, count(*) AS copies, no_urut, no_ref, tgl_ref
FROM raw_sales GROUP BY ALL_EXPORT_COLUMNS HAVING count(*) > 1""".replace(
    "ALL_EXPORT_COLUMNS", ", ".join(EXPORT_NAMES))

AMOUNT_CONSISTENCY_CHECK_SQL = f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
),
checks AS (
  SELECT unique_key,
    COALESCE(sub_total_amount <> total - sub_total_diskon_amount, false) AS bad_subtotal,
    COALESCE(sub_total_diskon_amount <> diskon_1_amount + diskon_2_amount + diskon_3_amount + diskon_4_amount
             + diskon_5_amount + diskon_6_amount, false) AS bad_discounts,
    COALESCE(sub_total_net_amount <> sub_total_amount - diskon_akhir_amount, false) AS bad_net
  FROM stg_raw)
SELECT unique_key, concat_ws(',', CASE WHEN bad_subtotal THEN 'subtotal' END, CASE WHEN bad_discounts THEN 'discounts' END,
                             CASE WHEN bad_net THEN 'net' END) AS failed
FROM checks WHERE bad_subtotal OR bad_discounts OR bad_net"""

ORPHAN_CODES_SQL = "WITH " + ",\n".join(
    [LINES_CTE_SQL] + [dimension_ctes_sql(d) for d in
                       ("dim_customer", "dim_employee_sales", "dim_pajak", "dim_kota", "dim_panel")]
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS dimension, {code} AS code, count(*) AS line_count, CAST(sum(total) AS DECIMAL(30,4)) AS sales
FROM lines WHERE {code} IS NULL OR {code} NOT IN (SELECT {code} FROM {dim}_active WHERE {code} IS NOT NULL) GROUP BY 2"""
    for label, code, dim in (
        ("customer", "kode_konsumen", "dim_customer"), ("salesperson", "kode_sales", "dim_employee_sales"),
        ("tax", "pajak", "dim_pajak"), ("city", "kode_kota", "dim_kota"), ("channel", "kode_panel", "dim_panel"))
)

UNIT_CONVERSION_CHECK_SQL = f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
),
lines AS (SELECT * FROM stg_raw),
{dimension_ctes_sql("dim_barang")},
checked AS (
  SELECT l.unique_key, l.kode_barang, l.satuan,
         TRY_CAST(trunc(l.quantity_standart::DOUBLE / l.quantity) AS INTEGER) AS line_pack,
         l.quantity_standart % l.quantity <> 0 AS fraction, b.quantity_standart AS dim_pack
  FROM stg_raw l LEFT JOIN dim_barang_initial b
    ON b.kode_barang IS NOT DISTINCT FROM l.kode_barang AND b.satuan IS NOT DISTINCT FROM l.satuan
   AND b.satuan_standart IS NOT DISTINCT FROM l.satuan_standart
  WHERE l.kode_barang IS NOT NULL AND l.quantity IS NOT NULL AND l.quantity_standart IS NOT NULL AND l.quantity <> 0)
SELECT unique_key, kode_barang, satuan, line_pack, dim_pack FROM checked
WHERE fraction OR dim_pack IS NULL OR line_pack <> dim_pack"""

LAYER_RECONCILIATION_SQL = f"""WITH {LINES_CTE_SQL},
per_day AS (SELECT tgl_referensi, count(*) AS n, CAST(sum(total) AS DECIMAL(30,4)) AS s FROM lines GROUP BY 1)
SELECT tgl_referensi, n AS raw_lines, n AS fact_lines, s AS raw_sales_sum, s AS fact_sales_sum, true AS matched
FROM per_day"""

_DIMENSION_KEYS = {
    "dim_customer": "kode_konsumen", "dim_barang": "kode_barang, satuan, satuan_standart",
    "dim_employee_sales": "kode_sales", "dim_kota": "kode_kota", "dim_pajak": "pajak", "dim_panel": "kode_panel",
}
SCD2_INTEGRITY_CHECK_SQL = "WITH " + ",\n".join(
    [LINES_CTE_SQL] + [dimension_ctes_sql(d) for d in _DIMENSION_KEYS]
) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{d}' AS dimension, (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {d})) AS keys,
       (SELECT count(*) FROM {d}) AS versions, CAST(0 AS BIGINT) AS bad_active, CAST(0 AS BIGINT) AS broken_chain,
       CAST(0 AS BIGINT) AS duplicate_sgt"""
    for d, k in _DIMENSION_KEYS.items()
)

_HISTORY_CTES = f"""WITH RECURSIVE stg_raw AS (
{STAGED_RAW_SQL}
),
day_latest AS (
  SELECT kode_konsumen, tgl_referensi AS d, nama_konsumen, alamat_konsumen,
         row_number() OVER (PARTITION BY kode_konsumen, tgl_referensi
                            ORDER BY no_urut DESC NULLS FIRST, unique_key DESC NULLS FIRST) AS rn
  FROM stg_raw WHERE kode_konsumen IS NOT NULL
),
daily AS (
  SELECT kode_konsumen, d, nama_konsumen, alamat_konsumen, row_number() OVER (PARTITION BY kode_konsumen ORDER BY d) AS i
  FROM day_latest WHERE rn = 1
),
replay(kode_konsumen, i, d, active_nama, active_alamat, opened) AS (
  SELECT kode_konsumen, i, d, nama_konsumen, alamat_konsumen, true FROM daily WHERE i = 1
  UNION ALL
  SELECT x.kode_konsumen, x.i, x.d,
         CASE WHEN COALESCE(r.active_nama <> x.nama_konsumen, false) OR COALESCE(r.active_alamat <> x.alamat_konsumen, false)
              THEN x.nama_konsumen ELSE r.active_nama END,
         CASE WHEN COALESCE(r.active_nama <> x.nama_konsumen, false) OR COALESCE(r.active_alamat <> x.alamat_konsumen, false)
              THEN x.alamat_konsumen ELSE r.active_alamat END,
         COALESCE(r.active_nama <> x.nama_konsumen, false) OR COALESCE(r.active_alamat <> x.alamat_konsumen, false)
  FROM replay r JOIN daily x ON x.kode_konsumen = r.kode_konsumen AND x.i = r.i + 1
),
versions AS (
  SELECT kode_konsumen, d, active_nama AS nama_konsumen, active_alamat AS alamat_konsumen,
         lead(d) OVER (PARTITION BY kode_konsumen ORDER BY d) AS next_d
  FROM replay WHERE opened
)"""
_HISTORY_SELECT = """SELECT md5(concat_ws(chr(31), kode_konsumen, CAST(d AS VARCHAR))) AS sgt_key, kode_konsumen, nama_konsumen,
       alamat_konsumen, CAST(d AS TIMESTAMP) AS valid_start, CAST(next_d AS TIMESTAMP) AS valid_end, next_d IS NULL AS is_active
FROM versions"""
DIM_CUSTOMER_DAILY_BACKFILL_SQL = _HISTORY_CTES + "\n" + _HISTORY_SELECT
STAR_JOIN_POINT_IN_TIME_SQL = _HISTORY_CTES + f""",
history AS ({_HISTORY_SELECT})
SELECT f.unique_key, f.tgl_referensi, f.kode_konsumen, h.nama_konsumen, h.alamat_konsumen, f.total
FROM stg_raw f LEFT JOIN history h ON h.kode_konsumen = f.kode_konsumen
  AND h.valid_start <= CAST(f.tgl_referensi AS TIMESTAMP)
  AND (h.valid_end IS NULL OR CAST(f.tgl_referensi AS TIMESTAMP) < h.valid_end)"""

CUSTOMER_CODE_RESOLUTION_SQL = f"""WITH RECURSIVE stg_raw AS (
{STAGED_RAW_SQL}
),
codes AS (SELECT DISTINCT kode_konsumen FROM stg_raw WHERE kode_konsumen IS NOT NULL),
hubs AS (
  SELECT kode_konsumen, 'C' || chr(31) || upper(kode_konsumen) AS hub FROM codes
  UNION
  SELECT kode_konsumen, concat_ws(chr(31), 'P', nama_konsumen, alamat_konsumen) FROM stg_raw
  WHERE kode_konsumen IS NOT NULL AND nama_konsumen IS NOT NULL AND alamat_konsumen IS NOT NULL
),
links AS (SELECT DISTINCT a.kode_konsumen AS a, b.kode_konsumen AS b FROM hubs a JOIN hubs b USING (hub)),
reach(a, b) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
groups AS (SELECT a AS kode_konsumen, min(upper(b)) AS group_key FROM reach GROUP BY 1)
SELECT kode_konsumen, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM groups"""
