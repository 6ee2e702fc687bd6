"""The loaded warehouse as lazy DataFrames, derived from a folder of source tables.

A folder holds `raw_sales` (the raw layer loaded so far), `src_sales` (the current
export) and `sales_targets`. The lines a warehouse holds after the next incremental run
are the raw layer plus the export lines dated after the raw layer's high-water mark, all
staged; the dimensions are the type 2 updates those lines produce. Reports use these
plans directly, so one report is one Spark job graph and nothing is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dimensions import DIMENSIONS, dim_date
from salesmart.operators.ingest import line_date, stamp_rows, watermark_filter
from salesmart.operators.scd2 import scd2_apply, scd2_initial
from salesmart.operators.staging import stage_sales
from salesmart.sources.tables import read_export, read_raw, read_targets, require_schema


@dataclass
class SalesTables:
    """The source tables of one folder and the warehouse they load into."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def require_declared_schemas(self) -> None:
        """Stop before any load when src_sales or raw_sales differs from its declaration."""
        for name in ("src_sales", "raw_sales"):
            require_schema(self.spark, name, self.path(name))

    @cached_property
    def raw(self) -> DataFrame:
        return read_raw(self.spark, self.path("raw_sales"))

    @cached_property
    def src(self) -> DataFrame:
        return read_export(self.spark, self.path("src_sales"))

    @cached_property
    def targets(self) -> DataFrame:
        return read_targets(self.spark, self.path("sales_targets"))

    @cached_property
    def marks(self) -> dict[str, dt.date | None]:
        """High-water marks after a first load over the raw layer, in one aggregation.

        raw_sales: the latest line date. Each dimension: the latest date of a line that
        carries its code, which is the latest valid_start its first load opens.
        """
        aggs = [F.max("tgl_referensi").alias("raw_sales")] + [
            F.max(F.when(F.col(spec.required).isNotNull(), F.col("tgl_referensi"))).alias(name)
            for name, spec in DIMENSIONS.items()
        ]
        return self.raw_staged.agg(*aggs).first().asDict()

    @property
    def raw_mark(self) -> dt.date | None:
        """Latest line date in the raw layer: the export is loaded after it."""
        return self.marks["raw_sales"]

    @cached_property
    def new_raw_rows(self) -> DataFrame:
        """Export lines the next incremental raw load appends, stamped."""
        if self.raw_mark is None:
            return stamp_rows(self.src.filter(line_date().isNotNull()))
        return stamp_rows(watermark_filter(self.src, self.raw_mark))

    @cached_property
    def raw_staged(self) -> DataFrame:
        return stage_sales(self.raw)

    @cached_property
    def lines(self) -> DataFrame:
        """Every staged line of the warehouse after the incremental load."""
        return self.raw_staged.unionByName(stage_sales(self.new_raw_rows))

    def initial_dimension(self, name: str) -> DataFrame:
        """A dimension's first load over the raw layer."""
        return scd2_initial(self.raw_staged, DIMENSIONS[name])

    def current_dimension(self, name: str, null_safe: bool = False) -> DataFrame:
        """A dimension after its first load over raw and the incremental update."""
        initial = self.initial_dimension(name)
        return scd2_apply(self.lines, initial, DIMENSIONS[name], mark=self.marks[name], null_safe=null_safe)

    def calendar(self) -> DataFrame:
        return dim_date(self.spark)


# -- the same lines in DuckDB SQL ----------------------------------------------------------
# The same lines written as DuckDB SQL over views raw_sales, src_sales and sales_targets,
# used by the tests as an independent formulation of staging and of the loaded lines.

_NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_DATE_RE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def float_text_sql(c: str) -> str:
    """Shortest decimal text of a 4-byte float: the fewest decimals that read back as it."""
    d = f"CAST({c} AS DOUBLE)"
    tries = " ".join(f"WHEN CAST(ROUND_EVEN({d}, {k}) AS FLOAT) = {c} THEN ROUND_EVEN({d}, {k})" for k in range(10))
    spelled = f"lower(CAST({c} AS VARCHAR))"
    special = (f"WHEN {spelled} LIKE '%nan' THEN 'NaN' WHEN {spelled} IN ('inf', 'infinity') THEN 'Infinity' "
               f"WHEN {spelled} IN ('-inf', '-infinity') THEN '-Infinity'")
    return f"CASE {special} ELSE CAST(CASE {tries} ELSE {d} END AS VARCHAR) END"


def staged_column_sql(column) -> str:
    c = f'"{column.source}"'
    if column.rule in ("text", "upper"):
        e = f"TRIM({c}, ' ')"
        if column.rule == "upper":
            e = f"UPPER({e})"
        e = f"NULLIF({e}, '')"
    elif column.rule == "date":
        t = f"TRIM({c}, ' ')"
        e = f"CASE WHEN regexp_full_match({t}, '{_DATE_RE}') THEN CAST(TRY_STRPTIME({t}, '%d/%m/%Y') AS DATE) END"
    else:
        text = c if column.source_type == "string" else float_text_sql(c)
        s = f"REPLACE(TRIM({text}, ' '), ',', '')"
        ok = f"regexp_full_match({s}, '{_NUMBER_RE}')"
        if column.type.startswith("decimal"):
            e = f"CASE WHEN {ok} THEN TRY_CAST({s} AS {column.type.upper()}) END"
        else:
            wide = f"TRY_CAST({s} AS DECIMAL(38,18))"
            target = "BIGINT" if column.type == "bigint" else "INTEGER"
            e = f"CASE WHEN {ok} AND {wide} = FLOOR({wide}) THEN TRY_CAST({wide} AS {target}) END"
    if column.default is not None:
        e = f"COALESCE({e}, '{column.default}')"
    return f"{e} AS {column.name}"


def _staged_select(table: str, with_ids: bool) -> str:
    from salesmart.schemas import EXPORT_COLUMNS

    head = "unique_key" if with_ids else "CAST(NULL AS VARCHAR) AS unique_key"
    tail = "load_at" if with_ids else "CAST(NULL AS TIMESTAMPTZ) AS load_at"
    cols = ",\n  ".join(staged_column_sql(c) for c in EXPORT_COLUMNS)
    return f"SELECT {head},\n  {cols},\n  {tail}\nFROM {table}"


# Staged raw lines, the raw mark, and the loaded lines F (raw plus export lines after the mark).
STAGED_RAW_SQL = _staged_select("raw_sales", True)
STAGED_SRC_SQL = _staged_select("src_sales", False)
LINES_CTE_SQL = f"""stg_raw AS (
{STAGED_RAW_SQL}
),
stg_src AS (
{STAGED_SRC_SQL}
),
raw_mark AS (SELECT max(tgl_referensi) AS m FROM stg_raw),
lines AS (
  SELECT * FROM stg_raw
  UNION ALL
  SELECT s.* FROM stg_src s, raw_mark WHERE s.tgl_referensi > raw_mark.m
)"""


_NULL_PART = "'_dbt_utils_surrogate_key_null_'"
_ORDER = "tgl_referensi DESC, no_urut DESC NULLS FIRST, unique_key DESC NULLS FIRST"

# Per dimension: natural key, (column, SQL expression) attributes in order, tracked columns.
_SQL_DIMENSIONS = {
    "dim_customer": (["kode_konsumen"], [("kode_konsumen", "kode_konsumen"), ("nama_konsumen", "nama_konsumen"),
                                          ("alamat_konsumen", "alamat_konsumen")], ["nama_konsumen", "alamat_konsumen"]),
    "dim_barang": (
        ["kode_barang", "satuan", "satuan_standart"],
        [
            ("natural_id", f"md5(concat_ws('-', COALESCE(kode_barang, {_NULL_PART}), COALESCE(satuan, {_NULL_PART}), "
                           f"COALESCE(satuan_standart, {_NULL_PART})))"),
            ("kode_barang", "kode_barang"), ("nama_jenis_barang", "nama_jenis_barang"), ("satuan", "satuan"),
            ("satuan_standart", "satuan_standart"),
            ("quantity_standart", "CASE WHEN quantity <> 0 THEN TRY_CAST(trunc(quantity_standart::DOUBLE / quantity) AS INTEGER) END"),
        ],
        ["nama_jenis_barang"],
    ),
    "dim_employee_sales": (["kode_sales"], [("kode_sales", "kode_sales"), ("nama_sales", "nama_sales")], ["nama_sales"]),
    "dim_kota": (["kode_kota"], [("kode_kota", "kode_kota"), ("nama_kota", "nama_kota")], ["nama_kota"]),
    "dim_pajak": (
        ["pajak"],
        [("pajak", "pajak"), ("kategori_pajak", "kategori_pajak"),
         ("persen", "CASE WHEN sub_total_net_amount <> 0 THEN TRY_CAST(ROUND(pajak_amount * 100 / sub_total_net_amount) AS INTEGER) END")],
        ["kategori_pajak"],
    ),
    "dim_panel": (["kode_panel"], [("kode_panel", "kode_panel"), ("nama_panel", "nama_panel")], ["nama_panel"]),
}


def _sgt(key: list[str], alias: str) -> str:
    parts = ", ".join(f"COALESCE({alias}.{k}, {_NULL_PART})" for k in key)
    return f"md5(concat_ws(chr(31), {parts}, CAST({alias}.d AS VARCHAR)))"


def dimension_ctes_sql(name: str, null_safe: bool = False) -> str:
    """CTEs over `stg_raw` and `lines`: {name}_initial, {name}_mark, {name}_newest,
    {name} (the whole dimension after the incremental update) and {name}_active."""
    key, attrs, tracked = _SQL_DIMENSIONS[name]
    required = key[0]
    cols = ", ".join(f"{e} AS {c}" for c, e in attrs)
    names = [c for c, _ in attrs]
    on = " AND ".join(f"i.{k} IS NOT DISTINCT FROM n.{k}" for k in key)
    if null_safe:
        differs = " OR ".join(f"(i.{t} IS DISTINCT FROM n.{t})" for t in tracked)
    else:
        differs = " OR ".join(f"COALESCE(i.{t} <> n.{t}, false)" for t in tracked)
    changed = f"(n.d IS NOT NULL AND i.d IS NOT NULL AND ({differs}))"
    opened = f"(n.d IS NOT NULL AND (i.d IS NULL OR {differs}))"
    pick = ", ".join(f"{{a}}.{c}" for c in names)
    return f"""{name}_initial AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {cols}, tgl_referensi AS d, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {_ORDER}) AS rn
    FROM stg_raw WHERE {required} IS NOT NULL) WHERE rn = 1
),
{name}_mark AS (SELECT max(d) AS m FROM {name}_initial),
{name}_newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {cols}, tgl_referensi AS d, row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {_ORDER}) AS rn
    FROM lines, {name}_mark WHERE {required} IS NOT NULL AND tgl_referensi > {name}_mark.m) WHERE rn = 1
),
{name}_pairs AS (
  SELECT i.d AS i_d, n.d AS n_d, {changed} AS is_changed, {opened} AS is_opened,
         {', '.join(f'i.{c} AS i_{c}' for c in names)}, {', '.join(f'n.{c} AS n_{c}' for c in names)}
  FROM {name}_initial i FULL OUTER JOIN {name}_newest n ON {on}
),
{name} AS (
  SELECT {_sgt(key, 'i')} AS sgt_key, {pick.format(a='i')}, CAST(i.d AS TIMESTAMP) AS valid_start,
         CASE WHEN p.is_changed THEN CAST(p.n_d AS TIMESTAMP) END AS valid_end, NOT p.is_changed AS is_active
  FROM {name}_initial i JOIN {name}_pairs p ON {' AND '.join(f'i.{k} IS NOT DISTINCT FROM p.i_{k}' for k in key)} AND p.i_d IS NOT NULL
  UNION ALL
  SELECT {_sgt(key, 'n')} AS sgt_key, {pick.format(a='n')}, CAST(n.d AS TIMESTAMP), CAST(NULL AS TIMESTAMP), true
  FROM {name}_newest n JOIN {name}_pairs p ON {' AND '.join(f'n.{k} IS NOT DISTINCT FROM p.n_{k}' for k in key)} AND p.n_d IS NOT NULL
  WHERE p.is_opened
),
{name}_active AS (SELECT * FROM {name} WHERE is_active)"""


def initial_dimension_sql(name: str) -> str:
    """The whole first-load dimension as DuckDB SQL over raw_sales."""
    key, attrs, _ = _SQL_DIMENSIONS[name]
    names = ", ".join(f"i.{c}" for c, _ in attrs)
    return f"""WITH stg_raw AS (
{STAGED_RAW_SQL}
),
lines AS (SELECT * FROM stg_raw),
{dimension_ctes_sql(name)}
SELECT {_sgt(key, 'i')} AS sgt_key, {names}, CAST(i.d AS TIMESTAMP) AS valid_start,
       CAST(NULL AS TIMESTAMP) AS valid_end, true AS is_active
FROM {name}_initial i"""


def incremental_dimension_sql(name: str, null_safe: bool = False) -> str:
    """The whole dimension after the incremental update, as DuckDB SQL."""
    return f"""WITH {LINES_CTE_SQL},
{dimension_ctes_sql(name, null_safe)}
SELECT * FROM {name}"""
