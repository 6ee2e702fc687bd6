"""Reports over loaded sales lines and the dimensions' current rows.

Every report is a grouped aggregation with map-side partial aggregation, so a hot key
(the walk-in customer, the best sellers) is pre-aggregated in each task before the
shuffle. Names are attached after aggregating, from the dimensions' active rows; the
aggregate result is what moves, not the lines. Top-k reports use `orderBy().limit()`,
which Spark runs as a distributed take-ordered, and number only the k rows kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import month_start, utc_date
from salesmart.operators.joins import salted_left_join
from salesmart.operators.scd2 import active_rows

SUM_TYPE = "decimal(30,4)"


def _sum(col: str, alias: str | None = None) -> Column:
    return F.sum(F.col(col)).cast(SUM_TYPE).alias(alias or col)


def _pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when either is NULL or whole is 0."""
    return F.when(whole != 0, part.cast("double") * F.lit(100.0) / whole.cast("double"))


def with_month(lines: DataFrame) -> DataFrame:
    """The lines with `month`, the first day of each line's month."""
    return lines.withColumn("month", month_start(F.col("tgl_referensi")))


def line_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Quantity, standard quantity, sales, discount, net, tax and line count per key."""
    return lines.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("quantity_standart").cast("bigint").alias("quantity_std"),
        _sum("total", "sales"),
        _sum("sub_total_diskon_amount", "discount"),
        _sum("sub_total_net_amount", "net"),
        _sum("pajak_amount", "tax"),
        F.count(F.lit(1)).alias("line_count"),
    )


def attach_current(
    df: DataFrame, dim: DataFrame, key: list[str], attrs: list[tuple[str, str]], hot: DataFrame | None = None
) -> DataFrame:
    """Left-join the active row of a dimension on its full key (NULL parts match).

    attrs are (dimension column, output name). For an aggregate (one row per key) Spark
    picks a broadcast or shuffled join from runtime sizes. For line-level input, where one
    key can hold a large share of the rows, pass its hot key values as `hot` and those
    keys' lines are spread over several tasks (see `salted_left_join`).
    """
    current = active_rows(dim).select(*[F.col(k).alias(f"_k_{k}") for k in key], *[F.col(a).alias(o) for a, o in attrs])
    if hot is not None:
        return salted_left_join(df, current, key, hot=hot)
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    return df.join(current, cond, "left").drop(*[f"_k_{k}" for k in key])


# -- dashboard charts and filters ----------------------------------------------------

def daily_sales(lines: DataFrame) -> DataFrame:
    """Sales and line count per transaction day."""
    return lines.groupBy("tgl_referensi").agg(_sum("total", "sales"), F.count(F.lit(1)).alias("line_count"))


def filter_date_range(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Lines dated in [start, end]. On a month-partitioned fact the month predicate
    prunes partition folders as well."""
    out = lines.filter(F.col("tgl_referensi").between(F.lit(start), F.lit(end)))
    if "tgl_month" in lines.columns:
        out = out.filter(F.col("tgl_month").between(F.lit(start.replace(day=1)), F.lit(end)))
    return out


def city_names(dim_kota: DataFrame, codes: list[str]) -> list[str]:
    """Current names of the given city codes (the dashboard's city picker)."""
    rows = active_rows(dim_kota).filter(F.col("kode_kota").isin(codes)).select("nama_kota").distinct().collect()
    return sorted(r["nama_kota"] for r in rows if r["nama_kota"] is not None)


def filter_cities(lines: DataFrame, dim_kota: DataFrame, names: list[str]) -> DataFrame:
    """Lines whose city code currently carries one of the names, whatever the line says."""
    chosen = active_rows(dim_kota).filter(F.col("nama_kota").isin(names)).select("kode_kota").distinct()
    return lines.join(chosen, "kode_kota", "left_semi")


def daily_sales_by_city(lines: DataFrame) -> DataFrame:
    """Sales and line count per day and city."""
    return lines.groupBy("tgl_referensi", "kode_kota").agg(_sum("total", "sales"), F.count(F.lit(1)).alias("line_count"))


def targets_in_force(targets: DataFrame) -> DataFrame:
    """Per (salesperson, month) the target with the latest set_at (larger amount on a
    tie), with the number of distinct revisions. Codes are trimmed of spaces."""
    t = targets.withColumn("kode_sales", F.trim("kode_sales")).dropDuplicates(
        ["kode_sales", "target_month", "target_amount", "set_at"]
    )
    w = Window.partitionBy("kode_sales", "target_month")
    ranked = t.withColumn(
        "_rn", F.row_number().over(w.orderBy(F.col("set_at").desc(), F.col("target_amount").desc()))
    ).withColumn("revisions", F.count(F.lit(1)).over(w))
    return ranked.filter("_rn = 1").select("kode_sales", "target_month", "target_amount", "set_at", "revisions")


def monthly_targets(targets: DataFrame) -> DataFrame:
    """Company target per month: the sum of every salesperson's target in force."""
    return (
        targets_in_force(targets)
        .groupBy(F.col("target_month").alias("month"))
        .agg(F.sum("target_amount").cast(SUM_TYPE).alias("target"))
    )


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Sales and line count per month."""
    return with_month(lines).groupBy("month").agg(_sum("total", "sales"), F.count(F.lit(1)).alias("line_count"))


def monthly_target_attainment(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly sales against the company target in force, as a percentage."""
    m = monthly_sales(lines).join(monthly_targets(targets), "month", "left")
    return m.select("month", "sales", "target", _pct(F.col("sales"), F.col("target")).alias("attainment_pct"))


def month_to_date_attainment(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Per sales day, sales from the first of its month up to that day against the month's target."""
    daily = daily_sales(lines).withColumn("month", month_start(F.col("tgl_referensi")))
    w = Window.partitionBy("month").orderBy("tgl_referensi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mtd = daily.withColumn("mtd_sales", F.sum("sales").over(w).cast(SUM_TYPE))
    out = mtd.join(monthly_targets(targets), "month", "left")
    return out.select("tgl_referensi", "month", "mtd_sales", "target", _pct(F.col("mtd_sales"), F.col("target")).alias("mtd_pct"))


def person_target_attainment(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Each salesperson's monthly sales against their own target in force.

    Months are those with sales; a person appears in a month with sales lines or a target.
    """
    m = with_month(lines)
    months = m.select("month").distinct()
    sales = m.filter(F.col("kode_sales").isNotNull()).groupBy("month", "kode_sales").agg(_sum("total", "sales"))
    tgt = (
        targets_in_force(targets)
        .select(F.col("target_month").alias("month"), "kode_sales", F.col("target_amount").alias("target"))
        .join(months, "month", "left_semi")
    )
    both = sales.join(tgt, ["month", "kode_sales"], "full")
    return both.select(
        "month", "kode_sales", "sales", "target", _pct(F.col("sales"), F.col("target")).alias("attainment_pct")
    )


def monthly_sales_by_person(lines: DataFrame, dim_employee_sales: DataFrame) -> DataFrame:
    """Sales and line count per month and salesperson, with the salesperson's current name."""
    agg = with_month(lines).groupBy("month", "kode_sales").agg(_sum("total", "sales"), F.count(F.lit(1)).alias("line_count"))
    named = attach_current(agg, dim_employee_sales, ["kode_sales"], [("nama_sales", "nama_sales")])
    return named.select("month", "kode_sales", "nama_sales", "sales", "line_count")


def monthly_sales_by_person_city(lines: DataFrame) -> DataFrame:
    """Sales and line count per month, salesperson and city."""
    return (
        with_month(lines)
        .groupBy("month", "kode_sales", "kode_kota")
        .agg(_sum("total", "sales"), F.count(F.lit(1)).alias("line_count"))
    )


def top_customers(lines: DataFrame, dim_customer: DataFrame, n: int = 10) -> DataFrame:
    """The n largest customers by sales, with net, discount and discount percentage.

    Ties on sales go by customer code; NULL sales rank last. Only the n rows kept are
    numbered and named: the dimension is first narrowed to their codes with a broadcast
    semi join, so a large customer dimension is scanned once and never shuffled.
    """
    per = lines.filter(F.col("kode_konsumen").isNotNull()).groupBy("kode_konsumen").agg(
        _sum("total", "sales"), _sum("sub_total_net_amount", "net"), _sum("sub_total_diskon_amount", "discount")
    )
    # The k rows kept are materialised once: both the numbering and the name lookup read them.
    top = per.orderBy(F.col("sales").desc_nulls_last(), F.col("kode_konsumen").asc()).limit(n).checkpoint()
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("sales").desc_nulls_last(), F.col("kode_konsumen").asc()))
    )
    current = active_rows(dim_customer).join(F.broadcast(top.select("kode_konsumen")), "kode_konsumen", "left_semi")
    named = ranked.join(F.broadcast(current.select("kode_konsumen", "nama_konsumen")), "kode_konsumen", "left")
    return named.select(
        F.col("rank").cast("int"),
        "kode_konsumen",
        "nama_konsumen",
        "sales",
        "net",
        "discount",
        _pct(F.col("discount"), F.col("sales")).alias("discount_pct"),
    )


def sales_by_customer(lines: DataFrame) -> DataFrame:
    """Quantities, sales, discount, net, tax and line count per customer code."""
    return line_totals(lines, ["kode_konsumen"])


def sales_by_product(lines: DataFrame, dim_barang: DataFrame) -> DataFrame:
    """Quantities and amounts per product and unit, with the current name and pack size."""
    key = ["kode_barang", "satuan", "satuan_standart"]
    agg = line_totals(lines, key)
    named = attach_current(agg, dim_barang, key, [("nama_jenis_barang", "nama_jenis_barang"), ("quantity_standart", "units_per_pack")])
    return named.select(*key, "nama_jenis_barang", "units_per_pack", "quantity", "quantity_std", "sales", "discount", "net", "tax", "line_count")


def sales_by_city(lines: DataFrame, dim_kota: DataFrame) -> DataFrame:
    """Quantities and amounts per city, with the city's current name."""
    named = attach_current(line_totals(lines, ["kode_kota"]), dim_kota, ["kode_kota"], [("nama_kota", "nama_kota")])
    return named.select("kode_kota", "nama_kota", "quantity", "quantity_std", "sales", "discount", "net", "tax", "line_count")


def sales_by_tax_code(lines: DataFrame, dim_pajak: DataFrame) -> DataFrame:
    """Quantities and amounts per tax code, with the current category and stored rate."""
    named = attach_current(
        line_totals(lines, ["pajak"]), dim_pajak, ["pajak"], [("kategori_pajak", "kategori_pajak"), ("persen", "persen")]
    )
    return named.select("pajak", "kategori_pajak", "persen", "quantity", "quantity_std", "sales", "discount", "net", "tax", "line_count")


def sales_by_channel(lines: DataFrame, dim_panel: DataFrame) -> DataFrame:
    """Quantities and amounts per sales channel, with the channel's current name."""
    named = attach_current(line_totals(lines, ["kode_panel"]), dim_panel, ["kode_panel"], [("nama_panel", "nama_panel")])
    return named.select("kode_panel", "nama_panel", "quantity", "quantity_std", "sales", "discount", "net", "tax", "line_count")


# -- analysis -------------------------------------------------------------------------

def salesperson_monthly_rank(lines: DataFrame) -> DataFrame:
    """Salespeople ranked by sales within each month (equal sales share a rank)."""
    per = (
        with_month(lines)
        .filter(F.col("kode_sales").isNotNull())
        .groupBy("month", "kode_sales")
        .agg(_sum("total", "sales"))
    )
    w = Window.partitionBy("month").orderBy(F.col("sales").desc_nulls_last())
    return per.withColumn("sales_rank", F.rank().over(w).cast("int"))


def customer_purchase_summary(lines: DataFrame) -> DataFrame:
    """Per customer: first and last purchase day, lines, invoices, sales and active days."""
    return (
        lines.filter(F.col("kode_konsumen").isNotNull())
        .groupBy("kode_konsumen")
        .agg(
            F.min("tgl_referensi").alias("first_date"),
            F.max("tgl_referensi").alias("last_date"),
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("no_referensi").alias("invoice_count"),
            _sum("total", "sales"),
            F.countDistinct("tgl_referensi").alias("active_days"),
        )
    )


def product_sales_ranking(lines: DataFrame, n: int = 20) -> DataFrame:
    """The n products that sold the most standard units, over all their units."""
    per = lines.filter(F.col("kode_barang").isNotNull()).groupBy("kode_barang").agg(
        F.sum("quantity_standart").cast("bigint").alias("quantity_std"), _sum("total", "sales")
    )
    order = [F.col("quantity_std").desc_nulls_last(), F.col("kode_barang").asc()]
    top = per.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "kode_barang", "quantity_std", "sales")


def tax_summary_monthly(lines: DataFrame) -> DataFrame:
    """Tax base, tax and net-with-tax per month and tax code."""
    return (
        with_month(lines)
        .groupBy("month", "pajak")
        .agg(
            _sum("sub_total_net_amount", "net"),
            _sum("pajak_amount", "tax"),
            _sum("sub_total_net_pajak_amount", "gross_with_tax"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


DISCOUNT_PARTS = (
    "diskon_1_amount", "diskon_2_amount", "diskon_3_amount", "diskon_4_amount",
    "diskon_5_amount", "diskon_6_amount", "diskon_akhir_amount", "sub_total_diskon_amount",
)


def discount_summary_monthly(lines: DataFrame) -> DataFrame:
    """Each discount component, the discount subtotal, sales and discount share per month."""
    agg = with_month(lines).groupBy("month").agg(*[_sum(c) for c in DISCOUNT_PARTS], _sum("total", "sales"))
    return agg.withColumn("discount_pct", _pct(F.col("sub_total_diskon_amount"), F.col("sales")))


def invoice_summary(lines: DataFrame) -> DataFrame:
    """Per invoice number: dates, customers, lines and amounts, for reconciliation."""
    return (
        lines.filter(F.col("no_referensi").isNotNull())
        .groupBy("no_referensi")
        .agg(
            F.min("tgl_referensi").alias("first_date"),
            F.max("tgl_referensi").alias("last_date"),
            F.countDistinct("kode_konsumen").alias("customer_count"),
            F.count(F.lit(1)).alias("line_count"),
            _sum("total", "sales"),
            _sum("sub_total_net_amount", "net"),
            _sum("pajak_amount", "tax"),
            _sum("sub_total_net_pajak_amount", "net_with_tax"),
        )
    )


def sales_per_workday_monthly(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly sales divided by the month's working days from the calendar; a month outside the calendar has none.

    The calendar has one row per day of a fixed span, so its monthly summary is small
    by construction and is broadcast.
    """
    workdays = calendar.groupBy(F.col("month_start_date").alias("month")).agg(
        F.count_if(F.col("is_workday")).alias("workdays")
    )
    sales = with_month(lines).groupBy("month").agg(_sum("total", "sales"), F.countDistinct("tgl_referensi").alias("selling_days"))
    out = sales.join(F.broadcast(workdays), "month", "left")
    return out.select(
        "month",
        "sales",
        F.coalesce("workdays", F.lit(0)).cast("bigint").alias("workdays"),
        F.when(F.col("workdays") != 0, F.col("sales").cast("double") / F.col("workdays")).alias("sales_per_workday"),
        "selling_days",
    )


def sales_by_weekday(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales by day of week with the calendar's Indonesian names and workday flag.

    The calendar is matched by day of week, so lines dated outside its years count too.
    """
    days = calendar.select(F.col("day_of_week").cast("int"), "day_of_week_name_id", "is_workday").distinct()
    joined = lines.withColumn("day_of_week", F.dayofweek("tgl_referensi")).join(F.broadcast(days), "day_of_week", "left")
    return joined.groupBy("day_of_week", "day_of_week_name_id", "is_workday").agg(
        _sum("total", "sales"), F.count(F.lit(1)).alias("line_count"), F.countDistinct("tgl_referensi").alias("selling_days")
    ).select(F.col("day_of_week").cast("int"), "day_of_week_name_id", "is_workday", "sales", "line_count", "selling_days")


def sales_cube_city_channel(lines: DataFrame) -> DataFrame:
    """Sales by city and channel with both subtotals and a grand total (a cube)."""
    cube = lines.cube("kode_kota", "kode_panel").agg(
        _sum("total", "sales"), F.count(F.lit(1)).alias("line_count"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "city_channel")
        .when(F.col("_gid") == 1, "city")
        .when(F.col("_gid") == 2, "channel")
        .otherwise("total")
    )
    return cube.select(level.alias("grouping_level"), "kode_kota", "kode_panel", "sales", "line_count")


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct buying customers per month, and how many bought for the first time."""
    per = with_month(lines).filter(F.col("kode_konsumen").isNotNull()).select("kode_konsumen", "month").distinct()
    first = per.groupBy("kode_konsumen").agg(F.min("month").alias("first_month"))
    active = per.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    new = first.groupBy(F.col("first_month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))
    months = with_month(lines).select("month").distinct()
    out = months.join(active, "month", "left").join(new, "month", "left")
    return out.select(
        "month",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
    )


def product_price_history(lines: DataFrame) -> DataFrame:
    """Lowest and highest unit price and line count per product, unit and month."""
    return (
        with_month(lines)
        .filter(F.col("kode_barang").isNotNull())
        .groupBy("kode_barang", "satuan", "month")
        .agg(F.min("harga_unit").alias("min_price"), F.max("harga_unit").alias("max_price"), F.count(F.lit(1)).alias("line_count"))
    )


def channel_share_monthly(lines: DataFrame) -> DataFrame:
    """Each channel's share of its month's sales."""
    per = with_month(lines).groupBy("month", "kode_panel").agg(_sum("total", "sales"))
    month_total = F.sum("sales").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", _pct(F.col("sales"), month_total))


def customer_change_log(dim_customer: DataFrame, since: dt.datetime | Column) -> DataFrame:
    """Name and address changes recorded after `since`: closed and new version side by side."""
    since_col = since if isinstance(since, Column) else F.lit(since)
    closed = dim_customer.filter(~F.col("is_active") & (F.col("valid_end") > since_col)).select(
        "kode_konsumen", "valid_end", F.col("nama_konsumen").alias("old_nama"), F.col("alamat_konsumen").alias("old_alamat")
    )
    opened = dim_customer.select(
        "kode_konsumen", F.col("valid_start").alias("valid_end"),
        F.col("nama_konsumen").alias("new_nama"), F.col("alamat_konsumen").alias("new_alamat"),
    )
    return closed.join(opened, ["kode_konsumen", "valid_end"], "inner").select(
        "kode_konsumen", utc_date(F.col("valid_end")).alias("change_date"), "old_nama", "old_alamat", "new_nama", "new_alamat"
    )


def monthly_sales_forecast(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Sales per salesperson in the month after the last complete one, from a least-squares trend.

    A month is complete once the data reach its last day. Each salesperson's series runs
    from their first month with sales to the last complete month, a month without sales
    counting as zero. The forecast is the fitted line one month on, floored at zero, shown
    beside the salesperson's target in force for that month. Who first sold after the last
    complete month has no history to forecast from.
    """
    per = (
        with_month(lines)
        .filter(F.col("kode_sales").isNotNull())
        .groupBy("kode_sales", "month")
        .agg(F.sum("total").cast("double").alias("sales"))
    )
    newest = lines.agg(F.max("tgl_referensi")).first()[0] or dt.date(1970, 1, 1)
    forecast_month = (newest + dt.timedelta(days=1)).replace(day=1)
    last_month = F.add_months(F.lit(forecast_month), -1)
    past = per.filter(F.col("month") <= last_month)
    grid = past.groupBy("kode_sales").agg(F.min("month").alias("first_month")).select(
        "kode_sales", "first_month", F.explode(F.sequence("first_month", last_month, F.expr("interval 1 month"))).alias("month")
    )
    series = grid.join(past, ["kode_sales", "month"], "left").select(
        "kode_sales",
        F.months_between("month", last_month).cast("double").alias("x"),
        F.coalesce(F.col("sales"), F.lit(0.0)).alias("y"),
    )
    fit = series.groupBy("kode_sales").agg(
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.avg("y").alias("_mean"),
        F.count(F.lit(1)).alias("months_used"),
    )
    trend = F.coalesce(F.col("_intercept") + F.col("_slope"), F.col("_mean"))
    forecast = fit.select(
        "kode_sales",
        F.lit(forecast_month).alias("forecast_month"),
        F.greatest(trend, F.lit(0.0)).cast(SUM_TYPE).alias("forecast_sales"),
        F.col("months_used").cast("bigint"),
    )
    tgt = targets_in_force(targets).select(
        "kode_sales", F.col("target_month").alias("forecast_month"), F.col("target_amount").alias("target")
    )
    out = forecast.join(tgt, ["kode_sales", "forecast_month"], "left")
    return out.withColumn("forecast_pct_of_target", _pct(F.col("forecast_sales"), F.col("target")))


def returns_by_month(lines: DataFrame) -> DataFrame:
    """Sales and returns per month by line kind (ref JUAL or RETUR, any case).

    Returns carry negative amounts, so net_sales is the plain sum of all lines and
    return_rate_pct is the returned amount as a share of gross sales.
    """
    kind = F.upper(F.col("ref"))
    total = F.col("total")
    agg = with_month(lines).groupBy("month").agg(
        F.count_if(kind == "JUAL").alias("sale_lines"),
        F.count_if(kind == "RETUR").alias("return_lines"),
        F.count_if(kind.isNull() | ~kind.isin("JUAL", "RETUR")).alias("other_lines"),
        F.sum(F.when(kind == "JUAL", total)).cast(SUM_TYPE).alias("gross_sales"),
        F.sum(F.when(kind == "RETUR", total)).cast(SUM_TYPE).alias("returns"),
        _sum("total", "net_sales"),
    )
    return agg.withColumn("return_rate_pct", _pct(-F.col("returns"), F.col("gross_sales")))


def customer_cohorts_monthly(lines: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, with how many of each group
    buy in that month and every later month (customer retention by cohort)."""
    active = with_month(lines).filter(F.col("kode_konsumen").isNotNull()).select("kode_konsumen", "month").distinct()
    first = active.groupBy("kode_konsumen").agg(F.min("month").alias("cohort_month"))
    cohort = active.join(first, "kode_konsumen")
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    out = per.join(sizes, "cohort_month")
    return out.select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers").cast("double") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )
