"""Invoices that bill a customer twice for the same goods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.reports import SUM_TYPE


def double_billing(lines: DataFrame, days: int = 7) -> DataFrame:
    """Invoices with the customer and content of an earlier one, dated at most `days` before.

    An invoice's content is its set of distinct (product, unit, quantity, amount), whatever
    the order and repetition of its lines. Invoices without a date, or with no or several
    customers, are left out. earlier_no is the nearest such invoice; sales counts the
    content once.

    Contents are compared by count and two 64-bit sums of hashes, which Spark adds up before
    the shuffle, so an invoice of any length stays a few numbers. A customer who buys the
    same thing all the time is split by period: each invoice is looked up in its own period
    of `days` and shown to the next one.
    """
    sales = lines.filter((F.upper("ref") == "JUAL") & F.col("no_referensi").isNotNull())
    item = [F.upper("kode_barang").alias("product"), F.upper("satuan").alias("unit"), "quantity", "total"]
    items = sales.select("no_referensi", F.upper("kode_konsumen").alias("customer"), F.col("tgl_referensi").alias("date"), *item)
    names = ["product", "unit", "quantity", "total"]
    items = items.groupBy("no_referensi", *names).agg(F.min("customer").alias("least"), F.max("customer").alias("most"), F.min("date").alias("date"))
    parts = [part for name in names for part in (F.col(name).isNull(), F.col(name))]
    wide = lambda salt: F.sum(F.xxhash64(F.lit(salt), *parts).cast("decimal(20,0)"))
    invoices = items.groupBy("no_referensi").agg(
        F.min("least").alias("kode_konsumen"), F.max("most").alias("_most"), F.min("date").alias("date"),
        F.struct(F.count(F.lit(1)), wide(1), wide(2)).alias("content"), F.sum("total").cast(SUM_TYPE).alias("sales"),
    ).filter((F.col("kode_konsumen") == F.col("_most")) & F.col("date").isNotNull())

    period = F.floor(F.unix_date("date") / days)
    seen = F.array(F.struct(period.alias("period"), F.lit(True).alias("own")), F.struct((period + 1).alias("period"), F.lit(False).alias("own")))
    in_order = Window.partitionBy("kode_konsumen", "content", "period").orderBy("date", "no_referensi")
    placed = invoices.withColumn("_at", F.explode(seen)).select("*", "_at.*")
    placed = placed.withColumn("earlier_no", F.lag("no_referensi").over(in_order)).withColumn("_earlier", F.lag("date").over(in_order))
    between = F.date_diff("date", "_earlier")
    return placed.filter(F.col("own") & (between <= days)).select(
        "no_referensi", "earlier_no", "kode_konsumen", between.alias("days_between"), "sales"
    )
