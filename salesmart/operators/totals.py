"""Daily totals per city and salesperson, kept up to date by adding each load's own lines.

Totals of separate loads add up to the totals of all their lines, so a stored table of them
never needs the fact again: charts per day, city or person read some rows a day instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start
from salesmart.operators.reports import SUM_TYPE

#: The column whose codes each dimension counts by.
TOTAL_CODES = {"city": "kode_kota", "salesperson": "kode_sales"}
SUMS = {"sales": "total", "discount": "sub_total_diskon_amount", "net": "sub_total_net_amount", "tax": "pajak_amount"}
TOTALS_SCHEMA = "tgl_referensi date, dimension string, code string, line_count bigint, " + ", ".join(f"{name} {SUM_TYPE}" for name in SUMS)
KEY = ("tgl_referensi", "dimension", "code")


def add_up(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals added up by the given columns; a sum of NULLs alone stays NULL."""
    return totals.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"), *[F.sum(name).cast(SUM_TYPE).alias(name) for name in SUMS]
    )


def daily_totals(staged: DataFrame) -> DataFrame:
    """Lines, sales, discount, net and tax per day, dimension and code, in one pass over the lines.

    Lines without a salesperson form a group of their own, and so do undated lines.
    """
    sums = [F.sum(column).cast(SUM_TYPE).alias(name) for name, column in SUMS.items()]
    both = staged.groupBy("tgl_referensi", *TOTAL_CODES.values()).agg(F.count(F.lit(1)).alias("line_count"), *sums)
    codes = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(code).alias("code")) for name, code in TOTAL_CODES.items()])
    return add_up(both.withColumn("_code", F.explode(codes)).select("*", "_code.*"), *KEY)


def sales_per_day(totals: DataFrame) -> DataFrame:
    """The daily sales trend, read from daily totals."""
    return add_up(totals.filter("dimension = 'city'"), "tgl_referensi").select("tgl_referensi", "sales", "line_count")


def sales_per_month(totals: DataFrame, dimension: str) -> DataFrame:
    """Monthly totals per city or per salesperson, read from daily totals."""
    rows = totals.filter(F.col("dimension") == dimension).withColumn("month", month_start(F.col("tgl_referensi")))
    return add_up(rows, "month", "code")
