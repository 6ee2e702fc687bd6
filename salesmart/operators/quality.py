"""Data-quality checks: declared column tests, consistency and referential checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import salted_left_join
from salesmart.operators.reports import SUM_TYPE
from salesmart.operators.scd2 import DimensionSpec, active_rows
from salesmart.schemas import EXPORT_NAMES

REPORT_SCHEMA = "table_name string, column_name string, check string, failures bigint"


def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULL count per column, all columns in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, failures)").select(
        F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check"), F.col("failures").cast("bigint")
    )


def check_unique(df: DataFrame, table: str, col: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    dups = df.filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
    return dups.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit("unique").alias("check"),
        F.col("failures").cast("bigint"),
    )


@dataclass(frozen=True)
class TableChecks:
    """The declared tests of one table: unique columns (also not NULL) and other not-NULL columns."""

    unique: tuple[str, ...]
    not_null: tuple[str, ...]


# The 41 declared checks of the loaded layers.
DECLARED_CHECKS: dict[str, TableChecks] = {
    "raw_sales": TableChecks(("unique_key",), ("no_urut", "load_at")),
    "stg_sales": TableChecks(
        ("unique_key",), ("no_urut", "kode_panel", "nama_panel", "keterangan", "nama_jenis_barang", "kode_kota", "nama_kota")
    ),
    "dim_barang": TableChecks(("sgt_key",), ("kode_barang", "nama_jenis_barang", "quantity_standart")),
    "dim_customer": TableChecks(("sgt_key",), ("kode_konsumen", "nama_konsumen")),
    "dim_employee_sales": TableChecks(("sgt_key",), ("kode_sales", "nama_sales")),
    "dim_kota": TableChecks(("sgt_key",), ("kode_kota", "nama_kota")),
    "dim_pajak": TableChecks(("sgt_key",), ("pajak", "kategori_pajak")),
    "dim_panel": TableChecks(("sgt_key",), ("kode_panel", "nama_panel")),
    "fact_transaction": TableChecks(("unique_key",), ("tgl_referensi",)),
}


def quality_report(tables: dict[str, DataFrame], checks: dict[str, TableChecks] = DECLARED_CHECKS) -> DataFrame:
    """Run every declared check; one row per check with its failure count."""
    parts = []
    for name, spec in checks.items():
        df = tables[name]
        not_null = list(spec.unique) + list(spec.not_null)
        parts.append(check_not_null(df, name, not_null))
        parts.extend(check_unique(df, name, c) for c in spec.unique)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def amount_consistency(staged: DataFrame) -> DataFrame:
    """Lines whose copied amounts do not add up: subtotal, discount sum or net.

    A check with a NULL operand is skipped. Amounts are only reported, never rewritten.
    """
    c = F.col
    subtotal = c("sub_total_amount") != c("total") - c("sub_total_diskon_amount")
    parts = [f"diskon_{i}_amount" for i in range(1, 7)]
    disc_sum = c(parts[0])
    for p in parts[1:]:
        disc_sum = disc_sum + c(p)
    discounts = c("sub_total_diskon_amount") != disc_sum
    net = c("sub_total_net_amount") != c("sub_total_amount") - c("diskon_akhir_amount")
    names = F.array(
        F.when(F.coalesce(subtotal, F.lit(False)), F.lit("subtotal")),
        F.when(F.coalesce(discounts, F.lit(False)), F.lit("discounts")),
        F.when(F.coalesce(net, F.lit(False)), F.lit("net")),
    )
    failed = F.array_join(F.filter(names, lambda x: x.isNotNull()), ",")
    return staged.select("unique_key", failed.alias("failed")).filter(F.col("failed") != "")


def unit_conversion(staged: DataFrame, dim_barang: DataFrame) -> DataFrame:
    """Lines whose pack size (standard quantity / quantity) disagrees with the product's.

    Reported when the standard quantity is not a whole multiple of the quantity, when the
    product unit has no pack size, or when the two pack sizes differ. Best-selling
    products' lines are spread over several tasks in the join.
    """
    key = ["kode_barang", "satuan", "satuan_standart"]
    lines = staged.filter(
        F.col("kode_barang").isNotNull() & F.col("quantity").isNotNull() & F.col("quantity_standart").isNotNull()
        & (F.col("quantity") != 0)
    ).select(
        "unique_key", *key,
        F.expr("try_cast(quantity_standart div quantity AS INT)").alias("line_pack"),
        (F.col("quantity_standart").cast("bigint") % F.col("quantity").cast("bigint") != 0).alias("_fraction"),
    )
    packs = active_rows(dim_barang).select(*[F.col(k).alias(f"_k_{k}") for k in key], F.col("quantity_standart").alias("dim_pack"))
    joined = salted_left_join(lines, packs, key)
    bad = F.col("_fraction") | F.col("dim_pack").isNull() | (F.col("line_pack") != F.col("dim_pack"))
    return joined.filter(F.coalesce(bad, F.lit(True))).select("unique_key", "kode_barang", "satuan", "line_pack", "dim_pack")


def scd2_integrity(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys, versions, keys without exactly one active version, broken validity chains
    and repeated surrogate keys of one versioned dimension."""
    key = list(spec.key)
    w = Window.partitionBy(*key).orderBy("valid_start", "sgt_key")
    chained = dim.withColumn("_next_start", F.lead("valid_start").over(w))
    broken = (
        (F.col("is_active") & F.col("valid_end").isNotNull())
        | (~F.col("is_active") & F.col("valid_end").isNull())
        | (F.col("_next_start").isNotNull() & ~F.col("valid_end").eqNullSafe(F.col("_next_start")))
    )
    per_key = chained.groupBy(*key).agg(
        F.count_if(F.col("is_active")).alias("_active"),
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(broken).alias("_broken"),
    )
    zero = F.lit(0).cast("bigint")
    stats = per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.sum("_versions").cast("bigint").alias("versions"),
        F.count_if(F.col("_active") != 1).cast("bigint").alias("bad_active"),
        F.sum("_broken").cast("bigint").alias("broken_chain"),
    ).withColumn("duplicate_sgt", zero)
    dup = (
        dim.groupBy("sgt_key").count().filter(F.col("count") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_sgt"))
        .select(zero.alias("keys"), zero.alias("versions"), zero.alias("bad_active"), zero.alias("broken_chain"), "duplicate_sgt")
    )
    both = stats.unionByName(dup).agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in
                                       ("keys", "versions", "bad_active", "broken_chain", "duplicate_sgt")])
    return both.select(F.lit(spec.name).alias("dimension"), "*")


ORPHAN_CHECKS = (
    ("customer", "kode_konsumen", "dim_customer"),
    ("salesperson", "kode_sales", "dim_employee_sales"),
    ("tax", "pajak", "dim_pajak"),
    ("city", "kode_kota", "dim_kota"),
    ("channel", "kode_panel", "dim_panel"),
)


def orphan_codes(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Codes used by lines that have no active row with exactly that code, per dimension."""
    parts = []
    for label, code, dim_name in ORPHAN_CHECKS:
        used = lines.groupBy(F.col(code).alias("code")).agg(
            F.count(F.lit(1)).alias("line_count"), F.sum("total").cast(SUM_TYPE).alias("sales")
        )
        known = active_rows(dims[dim_name]).select(F.col(code).alias("code")).distinct()
        missing = used.join(known, "code", "left_anti")
        parts.append(missing.select(F.lit(label).alias("dimension"), "code", "line_count", "sales"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in all 48 export columns (NULL equals NULL).

    Rows are compared whole only if the hash of their columns repeats, so that of most
    rows only the hash is shuffled.
    """
    raw = raw.withColumn("_hash", F.xxhash64(*EXPORT_NAMES))
    repeated = raw.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    raw = raw.join(repeated, "_hash", "left_semi")
    groups = raw.groupBy(*EXPORT_NAMES).agg(F.min("unique_key").alias("first_unique_key"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select("first_unique_key", "copies", "no_urut", "no_ref", "tgl_ref")


def layer_reconciliation(raw_staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day, line counts and sales of the raw layer against the fact."""
    r = raw_staged.groupBy("tgl_referensi").agg(
        F.count(F.lit(1)).alias("raw_lines"), F.sum("total").cast(SUM_TYPE).alias("raw_sales_sum")
    )
    f = fact.groupBy("tgl_referensi").agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("total").cast(SUM_TYPE).alias("fact_sales_sum")
    )
    j = r.join(f, "tgl_referensi", "full")
    raw_lines = F.coalesce("raw_lines", F.lit(0)).cast("bigint")
    fact_lines = F.coalesce("fact_lines", F.lit(0)).cast("bigint")
    return j.select(
        "tgl_referensi",
        raw_lines.alias("raw_lines"),
        fact_lines.alias("fact_lines"),
        "raw_sales_sum",
        "fact_sales_sum",
        ((raw_lines == fact_lines) & F.col("raw_sales_sum").eqNullSafe(F.col("fact_sales_sum"))).alias("matched"),
    )
