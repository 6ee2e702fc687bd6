"""Load jobs: each takes a folder of source tables and runs a load into a fresh warehouse.

Every job builds its warehouse in a new folder under the session's checkpoint root,
runs the loads it describes and returns the resulting table as read back from disk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dimensions import DIMENSIONS
from salesmart.operators.fact import fact_projection
from salesmart.operators.ingest import late_lines as late_export_lines
from salesmart.operators.quality import quality_report as run_checks
from salesmart.operators.staging import invalid_values, publish_view, stage_sales
from salesmart.plans.inputs import (
    LINES_CTE_SQL,
    STAGED_RAW_SQL,
    STAGED_SRC_SQL,
    SalesTables,
    dimension_ctes_sql,
    float_text_sql,
    staged_column_sql,
    incremental_dimension_sql,
    initial_dimension_sql,
)
from salesmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from salesmart.sources.tables import DECLARED, check_source_schemas, scratch_dir
from salesmart.schemas import EXPORT_COLUMNS, FACT_COLUMNS, SRC_SCHEMA, STAGED


#: The last day that the first load of the raw layer takes.
FIRST_LOAD_CUTOFF = dt.date(2025, 5, 8)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, "warehouse"))


def seeded_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, SalesTables]:
    """A warehouse whose raw layer starts as the folder's raw_sales."""
    tables = SalesTables(spark, folder)
    tables.require_declared_schemas()
    wh = new_warehouse(spark)
    wh.adopt_raw(tables.raw)
    return wh, tables


def write_table(df: DataFrame, label: str) -> DataFrame:
    """Write a report as its own table under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# -- sources and raw layer -------------------------------------------------------------

def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored schema of src_sales and raw_sales against the declared 48-column export."""
    t = SalesTables(spark, folder)
    return check_source_schemas(spark, {"src_sales": t.path("src_sales"), "raw_sales": t.path("raw_sales")})


def raw_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """First raw load from the export: lines dated up to 2025-05-08, stamped."""
    tables = SalesTables(spark, folder)
    tables.require_declared_schemas()
    wh = new_warehouse(spark)
    wh.load_raw(tables.src, cutoff=FIRST_LOAD_CUTOFF)
    return wh.read("raw_sales")


def raw_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw layer after appending the export lines dated after its mark."""
    wh, t = seeded_warehouse(spark, folder)
    wh.load_raw(t.src, cutoff=None)
    return wh.read("raw_sales")


def late_lines_lost(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines dated on or before the raw mark, kept in a side table, counted per day."""
    t = SalesTables(spark, folder)
    if t.raw_mark is None:
        late = spark.createDataFrame([], SRC_SCHEMA)
    else:
        late = write_table(late_export_lines(t.src, t.raw_mark), "late_lines")
    staged = stage_sales(late)
    return staged.groupBy("tgl_referensi").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total").cast("decimal(30,4)").alias("sales")
    )


def late_line_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """After both refresh runs, load the late export lines the raw layer lacks into raw
    and fact; returns the recovered raw rows."""
    wh, t, _ = refreshed_warehouse(spark, folder)
    return wh.recover_late_lines(t.src)


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Take run 2 of the refresh back out: per table the rows removed, versions opened again, rows left and mark."""
    wh, _, _ = refreshed_warehouse(spark, folder)
    names = ("raw_sales", "fact_transaction", *DIMENSIONS)
    loaded = wh.row_counts(names).select("table_name", F.col("row_count").alias("_rows"), F.col("active_rows").alias("_active"))
    wh.undo_refresh()
    removed = F.col("_rows") - F.col("row_count")
    reopened = F.col("active_rows") - (F.col("_active") - removed)  # every removed version was an open one
    left = wh.row_counts(names).join(loaded, "table_name").join(wh.marks(), "table_name")
    return left.select("table_name", removed.alias("removed_rows"), reopened.alias("reopened_rows"), "row_count", "mark")


def daily_totals_upkeep(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily totals after three loads: the raw layer, the export's newer lines, its late lines."""
    wh, t = seeded_warehouse(spark, folder)
    wh.add_daily_totals()
    wh.load_raw(t.src)
    wh.add_daily_totals()
    wh.append_late_lines(t.src)
    wh.add_daily_totals()
    return wh.daily_totals()


# -- staging -------------------------------------------------------------------------------

def staging_view(spark: SparkSession, folder: str) -> DataFrame:
    """The staging relation over the raw layer, published as the view stg_sales."""
    return publish_view(stage_sales(SalesTables(spark, folder).raw))


def staging_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cells that staging turns into NULL, written as a quarantine table."""
    return write_table(invalid_values(SalesTables(spark, folder).raw), "invalid_values")


# -- fact and dimensions -------------------------------------------------------------------

def fact_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after its first load over the raw layer."""
    wh, _ = seeded_warehouse(spark, folder)
    wh.load_fact()
    return wh.read("fact_transaction")


def fact_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the raw incremental load and the fact merge."""
    wh, t = seeded_warehouse(spark, folder)
    wh.load_fact()
    wh.load_raw(t.src, cutoff=None)
    wh.load_fact()
    return wh.read("fact_transaction")


def fact_layout_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The fact as stored: month folders, rows sorted by date and customer within them."""
    return fact_initial_load(spark, folder)


def fact_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact load by load, as past runs did, and compact it: lines, sales and data files per month."""
    raw = SalesTables(spark, folder).raw
    fact = new_warehouse(spark).tables["fact_transaction"]
    runs = sorted(r[0] for r in raw.select(F.unix_micros("load_at")).distinct().collect())
    for run in runs:
        fact.append(fact_projection(stage_sales(raw.filter(F.col("load_at") == F.timestamp_micros(F.lit(run))))))
    before = fact.file_counts().select(F.col("month").alias("_month"), F.col("files").alias("files_before")).checkpoint()
    fact.compact()
    fact.remove_superseded()
    sales = fact.read(hidden=True).groupBy(F.col("tgl_month").alias("_sold")).agg(F.sum("total").cast("decimal(30,4)").alias("sales"))
    after = fact.file_counts().join(before, F.col("month").eqNullSafe(F.col("_month"))).join(sales, F.col("month").eqNullSafe(F.col("_sold")))
    return after.select("month", F.col("row_count").alias("line_count"), "sales", "files_before", F.col("files").alias("files_after"))


def initial_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A dimension after its first load over the raw layer."""
    wh, _ = seeded_warehouse(spark, folder)
    wh.load_dimension(name)
    return wh.read(name)


def incremental_dimension(spark: SparkSession, folder: str, name: str, null_safe: bool = False) -> DataFrame:
    """A dimension after its first load and the type 2 update from the export."""
    wh, t = seeded_warehouse(spark, folder)
    wh.load_dimension(name)
    wh.load_raw(t.src, cutoff=None)
    wh.load_dimension(name, null_safe=null_safe)
    return wh.read(name)


def dim_customer_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_customer")


def dim_customer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_customer")


def dim_customer_incremental_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_customer", null_safe=True)


def dim_barang_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_barang")


def dim_barang_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_barang")


def dim_employee_sales_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_employee_sales")


def dim_employee_sales_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_employee_sales")


def dim_kota_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_kota")


def dim_kota_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_kota")


def dim_pajak_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_pajak")


def dim_pajak_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_pajak")


def dim_panel_initial(spark: SparkSession, folder: str) -> DataFrame:
    return initial_dimension(spark, folder, "dim_panel")


def dim_panel_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return incremental_dimension(spark, folder, "dim_panel")


def dim_barang_kemasan(spark: SparkSession, folder: str) -> DataFrame:
    """The packaging table rebuilt whole from the raw layer."""
    wh, _ = seeded_warehouse(spark, folder)
    wh.load_packaging()
    return wh.read("dim_barang_kemasan")


# -- the whole refresh -------------------------------------------------------------------------

def refreshed_warehouse(spark: SparkSession, folder: str) -> tuple[Warehouse, SalesTables, DataFrame]:
    """Run 1 over the raw layer, then run 2 with the current export (an empty raw layer
    would make run 2 a first load without cutoff); also returns run 2's row counts."""
    wh, t = seeded_warehouse(spark, folder)
    wh.refresh()
    counts = wh.refresh(t.src, cutoff=None)
    return wh, t, counts


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per table after run 1 over the raw layer and run 2 with the export."""
    return refreshed_warehouse(spark, folder)[2]


def warehouse_rerun_noop(spark: SparkSession, folder: str) -> DataFrame:
    """A third refresh with the same export: rows before, after and changed per table.

    A table whose committed segments did not change is unchanged without reading it;
    any other table is compared row by row (a multiset difference both ways).
    """
    wh, t, _ = refreshed_warehouse(spark, folder)
    names = ("raw_sales", *WAREHOUSE_TABLES)
    before = {n: wh.tables[n].snapshot() for n in names}
    wh.refresh(t.src, cutoff=None)
    rows = []
    for n in names:
        after = wh.tables[n].snapshot()
        old = wh.tables[n].read(before[n])
        if after == before[n]:
            count = old.count()
            rows.append((n, count, count, 0))
            continue
        new = wh.tables[n].read(after)
        changed = old.exceptAll(new).count() + new.exceptAll(old).count()
        rows.append((n, old.count(), new.count(), changed))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, rows_changed bigint")


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every warehouse table from the whole raw layer after the incremental run."""
    wh, _, _ = refreshed_warehouse(spark, folder)
    return wh.full_refresh()


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's mark after the first refresh over the raw layer."""
    wh, _ = seeded_warehouse(spark, folder)
    wh.refresh()
    return wh.marks()


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 41 declared column checks after both refresh runs."""
    wh, _, _ = refreshed_warehouse(spark, folder)
    raw = wh.read("raw_sales")
    tables = {"raw_sales": raw, "stg_sales": stage_sales(raw), "fact_transaction": wh.read("fact_transaction")}
    tables.update({name: wh.read(name) for name in DIMENSIONS})
    return run_checks(tables)


# -- the same queries in DuckDB SQL, over views raw_sales and src_sales -----------------------

STAGING_VIEW_SQL = STAGED_RAW_SQL
FACT_INITIAL_LOAD_SQL = f"WITH stg_raw AS (\n{STAGED_RAW_SQL}\n)\nSELECT {', '.join(FACT_COLUMNS)} FROM stg_raw"
DIM_CUSTOMER_INITIAL_SQL = initial_dimension_sql("dim_customer")
DIM_CUSTOMER_INCREMENTAL_SQL = incremental_dimension_sql("dim_customer")
DIM_CUSTOMER_INCREMENTAL_NULL_SAFE_SQL = incremental_dimension_sql("dim_customer", null_safe=True)
DIM_BARANG_INITIAL_SQL = initial_dimension_sql("dim_barang")
DIM_BARANG_INCREMENTAL_SQL = incremental_dimension_sql("dim_barang")
DIM_EMPLOYEE_SALES_INITIAL_SQL = initial_dimension_sql("dim_employee_sales")
DIM_EMPLOYEE_SALES_INCREMENTAL_SQL = incremental_dimension_sql("dim_employee_sales")
DIM_KOTA_INITIAL_SQL = initial_dimension_sql("dim_kota")
DIM_KOTA_INCREMENTAL_SQL = incremental_dimension_sql("dim_kota")
DIM_PAJAK_INITIAL_SQL = initial_dimension_sql("dim_pajak")
DIM_PAJAK_INCREMENTAL_SQL = incremental_dimension_sql("dim_pajak")
DIM_PANEL_INITIAL_SQL = initial_dimension_sql("dim_panel")
DIM_PANEL_INCREMENTAL_SQL = incremental_dimension_sql("dim_panel")
LATE_LINES_LOST_SQL = f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
),
stg_src AS (
{STAGED_SRC_SQL}
)
SELECT tgl_referensi, count(*) AS line_count, CAST(sum(total) AS DECIMAL(30,4)) AS sales
FROM stg_src WHERE tgl_referensi <= (SELECT max(tgl_referensi) FROM stg_raw)
GROUP BY 1"""


def _invalid_values_sql() -> str:
    checked = [c for c in EXPORT_COLUMNS if c.rule in ("number", "date")]
    parts = []
    for c in checked:
        text = f'"{c.source}"' if c.source_type == "string" else float_text_sql(f'"{c.source}"')
        value = staged_column_sql(c).rsplit(" AS ", 1)[0]
        parts.append(
            f"SELECT unique_key, '{c.source}' AS column_name, {text} AS raw_value FROM raw_sales "
            f"WHERE {text} IS NOT NULL AND TRIM({text}, ' ') <> '' AND ({value}) IS NULL"
        )
    return "\nUNION ALL\n".join(parts)


STAGING_INVALID_VALUES_SQL = _invalid_values_sql()

DIM_BARANG_KEMASAN_SQL = f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
)
SELECT md5(concat_ws(chr(31), COALESCE(kode_barang, '_dbt_utils_surrogate_key_null_'),
                     COALESCE(satuan, '_dbt_utils_surrogate_key_null_'),
                     COALESCE(nama_jenis_barang, '_dbt_utils_surrogate_key_null_'), '')) AS sgt_key,
       md5(concat_ws('-', COALESCE(kode_barang, '_dbt_utils_surrogate_key_null_'),
                     COALESCE(satuan, '_dbt_utils_surrogate_key_null_'),
                     COALESCE(satuan_standart, '_dbt_utils_surrogate_key_null_'))) AS id,
       no_urut, kode_barang, nama_jenis_barang, satuan, satuan_standart,
       CASE WHEN quantity <> 0 THEN TRY_CAST(trunc(quantity_standart::DOUBLE / quantity) AS INTEGER) END AS quantity_standart,
       harga_unit
FROM (SELECT *, row_number() OVER (PARTITION BY kode_barang, satuan, nama_jenis_barang
                                   ORDER BY no_urut DESC NULLS FIRST, unique_key DESC NULLS FIRST) AS rn
      FROM stg_raw WHERE kode_barang IS NOT NULL)
WHERE rn = 1"""

_DIMS = ("dim_customer", "dim_barang", "dim_employee_sales", "dim_kota", "dim_pajak", "dim_panel")

HIGH_WATER_MARKS_SQL = f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
)
SELECT 'raw_sales' AS table_name, max(tgl_referensi) AS mark FROM stg_raw
UNION ALL SELECT 'fact_transaction', max(tgl_referensi) FROM stg_raw
UNION ALL SELECT 'dim_customer', max(tgl_referensi) FILTER (WHERE kode_konsumen IS NOT NULL) FROM stg_raw
UNION ALL SELECT 'dim_barang', max(tgl_referensi) FILTER (WHERE kode_barang IS NOT NULL) FROM stg_raw
UNION ALL SELECT 'dim_employee_sales', max(tgl_referensi) FILTER (WHERE kode_sales IS NOT NULL) FROM stg_raw
UNION ALL SELECT 'dim_kota', max(tgl_referensi) FILTER (WHERE kode_kota IS NOT NULL) FROM stg_raw
UNION ALL SELECT 'dim_pajak', max(tgl_referensi) FILTER (WHERE pajak IS NOT NULL) FROM stg_raw
UNION ALL SELECT 'dim_panel', max(tgl_referensi) FILTER (WHERE kode_panel IS NOT NULL) FROM stg_raw"""

LOAD_ROLLBACK_SQL = "WITH " + ",\n".join([LINES_CTE_SQL] + [dimension_ctes_sql(d) for d in _DIMS]) + f""",
added AS (SELECT (SELECT count(*) FROM lines) - (SELECT count(*) FROM stg_raw) AS n),
marks AS ({HIGH_WATER_MARKS_SQL})
SELECT table_name, n AS removed_rows, NULL AS reopened_rows, (SELECT count(*) FROM stg_raw) AS row_count, mark
FROM marks, added WHERE table_name IN ('raw_sales', 'fact_transaction')
""" + "\n".join(
    f"""UNION ALL SELECT '{d}', (SELECT count(*) FILTER (WHERE is_opened) FROM {d}_pairs),
  (SELECT count(*) FILTER (WHERE is_changed) FROM {d}_pairs), (SELECT count(*) FROM {d}_initial), mark
FROM marks WHERE table_name = '{d}'""" for d in _DIMS
)


def _daily_totals_sql() -> str:
    names = ", ".join(f'"{c.source}"' for c in EXPORT_COLUMNS)
    staged = ", ".join(staged_column_sql(c) for c in EXPORT_COLUMNS)
    sums = ", ".join(
        f"CAST(sum({column}) AS DECIMAL(30,4)) AS {name}"
        for name, column in (("sales", "total"), ("discount", "sub_total_diskon_amount"), ("net", "sub_total_net_amount"), ("tax", "pajak_amount"))
    )
    return f"""WITH {LINES_CTE_SQL},
missing AS (SELECT {names} FROM src_sales EXCEPT ALL SELECT {names} FROM raw_sales),
late AS (SELECT {staged} FROM missing),
every AS (SELECT * EXCLUDE (unique_key, load_at) FROM lines
          UNION ALL BY NAME SELECT late.* FROM late, raw_mark WHERE tgl_referensi <= raw_mark.m)
SELECT tgl_referensi, 'city' AS dimension, kode_kota AS code, count(*) AS line_count, {sums} FROM every GROUP BY ALL
UNION ALL SELECT tgl_referensi, 'salesperson', kode_sales, count(*), {sums} FROM every GROUP BY ALL"""


DAILY_TOTALS_UPKEEP_SQL = _daily_totals_sql()

WAREHOUSE_REFRESH_SQL = "WITH " + ",\n".join([LINES_CTE_SQL] + [dimension_ctes_sql(d) for d in _DIMS]) + """
SELECT 'raw_sales' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS active_rows FROM lines
UNION ALL SELECT 'fact_transaction', count(*), NULL FROM lines
""" + "".join(
    f"UNION ALL SELECT '{d}', count(*), count(*) FILTER (WHERE is_active) FROM {d}\n" for d in _DIMS
) + "UNION ALL SELECT 'dim_date', 4018, NULL"

WAREHOUSE_FULL_REFRESH_SQL = f"""WITH {LINES_CTE_SQL}
SELECT 'fact_transaction' AS table_name, count(*) AS row_count, CAST(NULL AS BIGINT) AS active_rows FROM lines
UNION ALL SELECT 'dim_customer', count(DISTINCT kode_konsumen), count(DISTINCT kode_konsumen) FROM lines
UNION ALL SELECT 'dim_barang', count(*), count(*) FROM (SELECT DISTINCT kode_barang, satuan, satuan_standart FROM lines
                                                    WHERE kode_barang IS NOT NULL)
UNION ALL SELECT 'dim_employee_sales', count(DISTINCT kode_sales), count(DISTINCT kode_sales) FROM lines
UNION ALL SELECT 'dim_kota', count(DISTINCT kode_kota), count(DISTINCT kode_kota) FROM lines
UNION ALL SELECT 'dim_pajak', count(DISTINCT pajak), count(DISTINCT pajak) FROM lines
UNION ALL SELECT 'dim_panel', count(DISTINCT kode_panel), count(DISTINCT kode_panel) FROM lines
UNION ALL SELECT 'dim_date', 4018, NULL"""


def _quality_report_sql() -> str:
    dims = {
        "dim_barang": ["kode_barang", "nama_jenis_barang", "quantity_standart"],
        "dim_customer": ["kode_konsumen", "nama_konsumen"],
        "dim_employee_sales": ["kode_sales", "nama_sales"],
        "dim_kota": ["kode_kota", "nama_kota"],
        "dim_pajak": ["pajak", "kategori_pajak"],
        "dim_panel": ["kode_panel", "nama_panel"],
    }
    tables = {
        "raw_sales": ("raw_lines", "unique_key", ["no_urut", "load_at"]),
        "stg_sales": ("keyed_lines", "unique_key", ["no_urut", "kode_panel", "nama_panel", "keterangan", "nama_jenis_barang",
                                               "kode_kota", "nama_kota"]),
        **{d: (d, "sgt_key", cols) for d, cols in dims.items()},
        "fact_transaction": ("keyed_lines", "unique_key", ["tgl_referensi"]),
    }
    parts = []
    for name, (source, unique, not_null) in tables.items():
        for col in [unique, *not_null]:
            parts.append(f"SELECT '{name}' AS table_name, '{col}' AS column_name, 'not_null' AS \"check\", "
                         f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {source}")
        parts.append(f"SELECT '{name}', '{unique}', 'unique', count(*) FROM (SELECT {unique} FROM {source} "
                     f"WHERE {unique} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
    raw_lines = f"""raw_lines AS (
  SELECT unique_key, "no_urut", load_at FROM raw_sales
  UNION ALL
  SELECT 'new' || CAST(row_number() OVER () AS VARCHAR), s."no_urut", now()
  FROM src_sales s, raw_mark WHERE {staged_column_sql(STAGED['tgl_referensi']).rsplit(' AS ', 1)[0]} > raw_mark.m
)"""
    keyed = ("keyed_lines AS (SELECT * REPLACE (COALESCE(unique_key, 'new' || CAST(row_number() OVER () AS VARCHAR)) "
             "AS unique_key) FROM lines)")
    ctes = [LINES_CTE_SQL, raw_lines, keyed] + [dimension_ctes_sql(d) for d in dims]
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts)


QUALITY_REPORT_SQL = _quality_report_sql()

WAREHOUSE_RERUN_NOOP_SQL = f"""WITH counts AS ({WAREHOUSE_REFRESH_SQL})
SELECT table_name, row_count AS rows_before, row_count AS rows_after, CAST(0 AS BIGINT) AS rows_changed FROM counts"""


def _source_schema_sql() -> str:
    spark_names = (
        "CASE data_type WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string' "
        "WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
        "ELSE lower(data_type) END"
    )
    parts = []
    for table, fields in DECLARED.items():
        declared = ", ".join(f"({i}, '{n}', '{t}')" for i, (n, t) in enumerate(fields, start=1))
        parts.append(f"""SELECT '{table}' AS table_name, COALESCE(d.position, f.ordinal_position) AS position,
       COALESCE(d.column_name, f.column_name) AS column_name, d.declared_type, {spark_names} AS found_type,
       COALESCE(d.position = f.ordinal_position AND d.declared_type = {spark_names}, false) AS ok
FROM (VALUES {declared}) d(position, column_name, declared_type)
FULL OUTER JOIN (SELECT column_name, ordinal_position, data_type FROM information_schema.columns
                 WHERE table_name = '{table}') f ON f.column_name = d.column_name""")
    return "\nUNION ALL\n".join(parts)


SOURCE_SCHEMA_CHECK_SQL = _source_schema_sql()
