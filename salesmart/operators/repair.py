"""Mending what the export and its loads got wrong, beside the loaded layers and never in them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.functions.cleaning import clean_text
from salesmart.operators.joins import salted_left_join
from salesmart.operators.reports import SUM_TYPE
from salesmart.operators.staging import stage_sales
from salesmart.schemas import EXPORT_NAMES

#: Per kind of code: its export column, the column whose equal values suggest it, and whether letter case matters there.
CODE_SOURCES = {
    "customer": ("kode_cust", "no_ref", True),
    "channel": ("kode_panel", "no_ref", True),
    "salesperson": ("kode_sales", "no_ref", True),
    "city": ("kode_kota", "no_ref", True),
    "product": ("kode_barang", "nama_jns_brg", False),
    "tax": ("pajak", "kode_barang", False),
}


def missing_codes(raw: DataFrame) -> DataFrame:
    """unique_key, dimension, code, candidates: one row for each code that a raw line lacks.

    Other lines of the same invoice suggest customer, channel, salesperson and city, lines
    with the same product name the product, and lines of the same product the tax code.
    `code` is given if they agree on one, up to letter case, and is then upper-cased.

    Suggestions are made distinct before they meet the lines that need them, and lines of
    one value, such as those without an invoice number, are spread over several tasks.
    """
    codes = [
        F.struct(
            F.lit(name).alias("dimension"),
            clean_text(F.col(link), upper=not exact).alias("link"),
            clean_text(F.col(code), upper=True).alias("code"),
        )
        for name, (code, link, exact) in CODE_SOURCES.items()
    ]
    cells = raw.select("unique_key", F.inline(F.array(*codes)))
    known = cells.filter("code is not null and link is not null").select("dimension", "link", "code").distinct()
    known = known.groupBy(F.col("dimension").alias("_k_dimension"), F.col("link").alias("_k_link")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("code").alias("only")
    )
    lacking = cells.filter("code is null").select("unique_key", "dimension", "link")
    return salted_left_join(lacking, known, ["dimension", "link"]).select(
        "unique_key",
        "dimension",
        F.when(F.col("candidates") == 1, F.col("only")).alias("code"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def corrected_lines(*layers: DataFrame) -> DataFrame:
    """Staged lines of all layers, repeated ones once, undated ones dated from their invoice.

    Lines are the same if all 48 export columns are. A line without a readable date takes
    that of its invoice's other lines if they have exactly one.
    """
    rows = layers[0].select(*EXPORT_NAMES)
    for layer in layers[1:]:
        rows = rows.unionByName(layer.select(*EXPORT_NAMES))
    lines = stage_sales(rows.distinct()).drop("unique_key", "load_at").checkpoint()
    undated = lines.filter("tgl_referensi is null")
    dates = lines.filter("tgl_referensi is not null and no_referensi is not null").groupBy(
        F.col("no_referensi").alias("_k_no_referensi")
    ).agg(F.min("tgl_referensi").alias("first"), F.max("tgl_referensi").alias("last"))
    found = salted_left_join(undated, dates, ["no_referensi"])
    found = found.withColumn("tgl_referensi", F.when(F.col("first") == F.col("last"), F.col("first")))
    return lines.filter("tgl_referensi is not null").unionByName(found.select(*lines.columns))


def restated_sales(reported: DataFrame, corrected: DataFrame) -> DataFrame:
    """month, reported_lines, corrected_lines, reported_sales, corrected_sales, difference.

    Lines left without a date make a row with month NULL.
    """
    month = month_start(F.col("tgl_referensi")).alias("month")
    parts = [
        lines.groupBy(month).agg(F.count(F.lit(1)).alias(f"{name}_lines"), F.sum("total").cast(SUM_TYPE).alias(f"{name}_sales"))
        for name, lines in (("reported", reported), ("corrected", corrected))
    ]
    sales = lambda name: F.sum(f"{name}_sales").cast(SUM_TYPE)
    lines = lambda name: F.coalesce(F.sum(f"{name}_lines"), F.lit(0)).alias(f"{name}_lines")
    zero = F.lit(0).cast(SUM_TYPE)
    difference = F.coalesce(sales("corrected"), zero) - F.coalesce(sales("reported"), zero)
    return parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("month").agg(
        lines("reported"),
        lines("corrected"),
        sales("reported").alias("reported_sales"),
        sales("corrected").alias("corrected_sales"),
        difference.cast(SUM_TYPE).alias("difference"),
    )
