"""Approximate summaries computed in one pass with mergeable per-task partials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.reports import with_month


def approx_distinct_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative error ~rsd)."""
    return (
        with_month(lines)
        .groupBy("month")
        .agg(F.approx_count_distinct("kode_konsumen", rsd).cast("bigint").alias("approx_customers"))
    )


def approx_line_value_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month the approximate median, 90th and 99th percentile of net line value.

    percentile_approx keeps a mergeable sketch per task; the rank error is at most
    1/accuracy of the month's line count.
    """
    q = F.percentile_approx("sub_total_net_amount", [0.5, 0.9, 0.99], accuracy)
    agg = with_month(lines).groupBy("month").agg(F.count("sub_total_net_amount").alias("n"), q.alias("_q"))
    return agg.filter(F.col("n") > 0).select(
        "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least `share` of all lines, with their line counts.

    Counted with a grouped aggregation whose map-side partials keep one counter per
    product per task, and written once, so the pass over lines is single and the counts
    are exact; the total line count is a scalar subquery over the per-product counts.
    """
    counts = lines.groupBy("kode_barang").agg(F.count(F.lit(1)).alias("est_lines")).checkpoint()
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.filter(F.col("kode_barang").isNotNull() & (F.col("est_lines") >= total * F.lit(share))).select(
        "kode_barang", F.col("est_lines").cast("bigint")
    )
