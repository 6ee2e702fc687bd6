"""Products bought together on one invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(lines: DataFrame, one_in: int = 5000) -> DataFrame:
    """product, also_bought, baskets, support, confidence, lift: pairs on at least one in `one_in` baskets.

    A basket is the set of products, in any letter case, sold on one invoice. Each pair
    appears in both directions.

    A product that is too rare by itself cannot be part of a frequent pair, so it is left
    out before pairs are formed. At most `one_in` times the mean basket size products
    remain, which bounds the pairs of even the longest invoice; they are counted in each
    task before they are shuffled.
    """
    sold = lines.filter((F.upper("ref") == "JUAL") & F.col("kode_barang").isNotNull() & F.col("no_referensi").isNotNull())
    items = sold.select("no_referensi", F.upper("kode_barang").alias("product")).distinct().checkpoint()
    total = items.select("no_referensi").distinct().count()
    often = lambda count: F.col(count) * one_in >= total
    known = items.groupBy("product").agg(F.count(F.lit(1)).alias("n")).filter(often("n")).checkpoint()
    baskets = items.join(known, "product", "left_semi").groupBy("no_referensi").agg(F.sort_array(F.collect_list("product")).alias("all"))
    first = baskets.select("all", F.posexplode("all").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).filter(often("baskets"))
    both = pairs.select(
        F.inline(F.array(F.struct(F.col("a").alias("product"), F.col("b").alias("also_bought")),
                         F.struct(F.col("b").alias("product"), F.col("a").alias("also_bought")))),
        "baskets",
    )
    other = known.select(F.col("product").alias("also_bought"), F.col("n").alias("n_other"))
    confidence = F.col("baskets") / F.col("n")
    return both.join(known, "product").join(other, "also_bought").select(
        "product",
        "also_bought",
        "baskets",
        (F.col("baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_other") / F.lit(total))).alias("lift"),
    )
