"""The sales that returned goods came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import salted_left_join

#: What a return and its sale have in common, in any letter case.
GOODS = ("kode_konsumen", "kode_barang", "satuan")


def last_sale_of_returns(staged: DataFrame) -> DataFrame:
    """unique_key, sale_key, sale_date, days_between for each returned line.

    A return's origin is the customer's latest sale of the product in that unit, dated on
    or before the return; of one day's sales the one with the greatest no_urut (a missing
    one counts as greatest), then the greatest unique_key. The last three columns are NULL
    if there is none.

    Lines are first reduced to one row per customer, product, unit and day, so the walk-in
    customer's best-sellers are as many rows as there are days when they are put in order.
    """
    kind = F.upper("ref")
    lines = staged.filter(kind.isin("JUAL", "RETUR")).select(
        "unique_key", "no_urut", "tgl_referensi", kind.alias("kind"), *[F.upper(c).alias(c) for c in GOODS]
    )
    key = [*GOODS, "tgl_referensi"]
    sale = F.struct(F.col("no_urut").isNull().alias("unnumbered"), "no_urut", "unique_key")
    days = lines.dropna(subset=key).groupBy(*key).agg(
        F.max(F.when(F.col("kind") == "JUAL", sale)).alias("sale"), F.bool_or(F.col("kind") == "RETUR").alias("returned")
    )
    so_far = Window.partitionBy(*GOODS).orderBy("tgl_referensi").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.when(F.col("sale").isNotNull(), F.struct(F.col("sale.unique_key").alias("key"), F.col("tgl_referensi").alias("date")))
    origins = days.withColumn("origin", F.last(dated, ignorenulls=True).over(so_far)).filter("returned and origin is not null")
    origins = origins.select(*[F.col(c).alias(f"_k_{c}") for c in key], "origin")
    returns = lines.filter("kind = 'RETUR'").select("unique_key", *key)
    return salted_left_join(returns, origins, key).select(
        "unique_key",
        F.col("origin.key").alias("sale_key"),
        F.col("origin.date").alias("sale_date"),
        F.datediff("tgl_referensi", "origin.date").alias("days_between"),
    )
