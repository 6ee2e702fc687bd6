"""What moved a product's monthly net sales since the year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.operators.reports import SUM_TYPE

MEASURES = {"quantity": "quantity_standart", "gross": "total", "net": "sub_total_net_amount"}


def sales_change_drivers(lines: DataFrame) -> DataFrame:
    """Per product and month, the steps from last year's net sales to this year's.

    net_before -> at_new_volume -> at_new_price -> net: the steps are the effects of volume,
    of price and of discount. Last year's net is first scaled to this year's quantity, then
    to this year's gross sales. Where either year's quantity or gross sales is zero or less,
    as for new and dropped products, both middle values are NULL. Lines without a product
    code count as one product; months start a year after the first line.

    Every monthly total is placed in its own month and in the one a year later, so one
    aggregation brings both years together, without a join.
    """
    sums = [F.coalesce(F.sum(column).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias(name) for name, column in MEASURES.items()]
    monthly = lines.groupBy(month_start(F.col("tgl_referensi")).alias("month"), F.upper("kode_barang").alias("kode_barang")).agg(*sums)
    monthly = monthly.filter("month is not null")
    days = lines.agg(F.min("tgl_referensi").alias("first"), F.max("tgl_referensi").alias("last")).first()

    years = F.array(F.struct(F.col("month"), F.lit(True).alias("now")), F.struct(F.add_months("month", 12).alias("month"), F.lit(False).alias("now")))
    placed = monthly.withColumn("_at", F.explode(years)).select("kode_barang", *MEASURES, "_at.*")
    value = lambda name, now: F.coalesce(F.sum(F.when(F.col("now") == now, F.col(name))), F.lit(0)).cast(SUM_TYPE)
    both = placed.groupBy("month", "kode_barang").agg(
        *[value(name, True).alias(name) for name in MEASURES], *[value(name, False).alias(f"{name}_before") for name in MEASURES]
    )
    first = month_start(F.add_months(F.lit(days["first"]).cast("date"), 12))
    both = both.filter((F.col("month") >= first) & (F.col("month") <= F.lit(days["last"]).cast("date")))
    comparable = F.least("quantity", "quantity_before", "gross", "gross_before") > 0
    scaled = lambda name: F.when(comparable, F.col("net_before").cast("double") * F.col(name).cast("double") / F.col(f"{name}_before").cast("double"))
    return both.select("month", "kode_barang", "net_before", scaled("quantity").alias("at_new_volume"), scaled("gross").alias("at_new_price"), "net")
