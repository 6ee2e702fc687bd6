"""The rows behind the dashboard's charts, for each city and for all cities together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.reports import SUM_TYPE, attach_current, monthly_targets, with_month

AMOUNTS = {"sales": "total", "discount": "sub_total_diskon_amount", "net": "sub_total_net_amount"}
COLUMNS = ("chart", "kode_kota", "period", "code", "name", *AMOUNTS, "target", "pct")


def _share(part: str, whole: str) -> Column:
    return F.when(F.col(whole) != 0, F.col(part).cast("double") * 100.0 / F.col(whole).cast("double"))


def _totals(lines: DataFrame, *keys: str) -> DataFrame:
    """Sales, discount and net per key for each city, and over all cities with kode_kota NULL."""
    per_city = lines.groupBy("kode_kota", *keys).agg(*[F.sum(c).cast(SUM_TYPE).alias(n) for n, c in AMOUNTS.items()])
    everywhere = per_city.groupBy(*keys).agg(*[F.sum(n).cast(SUM_TYPE).alias(n) for n in AMOUNTS])
    return per_city.filter("kode_kota is not null").unionByName(everywhere, allowMissingColumns=True)


def chart_rows(lines: DataFrame, targets: DataFrame, people: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """chart, kode_kota, period, code, name, sales, discount, net, target, pct of all four charts.

    daily_sales has a row per day, sales_by_person one per month and salesperson,
    top_customers the `top` customers with the greatest sales (pct: discount in percent of
    sales), monthly_target one per month, for all cities only (pct: sales in percent of
    the target). `people` and `customers` are the dimensions that names come from.

    Every city's totals are added up again for all cities, so the lines are read once per
    chart; of the customers only each task's `top` per city are moved to be ranked.
    """
    daily = _totals(lines.withColumnRenamed("tgl_referensi", "period"), "period")
    monthly = with_month(lines).withColumnRenamed("month", "period")
    by_person = attach_current(_totals(monthly, "period", "kode_sales"), people, ["kode_sales"], [("nama_sales", "name")])
    buyers = _totals(lines.filter("kode_konsumen is not null"), "kode_konsumen")
    best_first = Window.partitionBy("kode_kota").orderBy(F.desc_nulls_last("sales"), "kode_konsumen")
    best = buyers.withColumn("_place", F.row_number().over(best_first)).filter(F.col("_place") <= top)
    best = attach_current(best, customers, ["kode_konsumen"], [("nama_konsumen", "name")])
    months = monthly.groupBy("period").agg(*[F.sum(c).cast(SUM_TYPE).alias(n) for n, c in AMOUNTS.items()])
    months = months.join(monthly_targets(targets).withColumnRenamed("month", "period"), "period", "left")
    charts = {
        "daily_sales": daily,
        "sales_by_person": by_person.withColumnRenamed("kode_sales", "code"),
        "top_customers": best.withColumnRenamed("kode_konsumen", "code").withColumn("pct", _share("discount", "sales")),
        "monthly_target": months.withColumn("pct", _share("sales", "target")),
    }
    out = lines.sparkSession.createDataFrame(
        [], "chart string, kode_kota string, period date, code string, name string, "
        f"sales {SUM_TYPE}, discount {SUM_TYPE}, net {SUM_TYPE}, target {SUM_TYPE}, pct double"
    )
    for chart, rows in charts.items():
        out = out.unionByName(rows.withColumn("chart", F.lit(chart)), allowMissingColumns=True)
    return out.select(*COLUMNS)
