"""Report jobs: each takes a folder of source tables and returns one report.

The lines are those of the warehouse after the next incremental load (the raw layer
plus export lines dated after its mark, staged), and names come from the dimensions'
current rows after that load. Both are read from storage; see `LoadedTables`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import reports as R
from salesmart.operators import sketches
from salesmart.operators.fact import fact_projection
from salesmart.operators.star import star_join
from salesmart.plans.inputs import LINES_CTE_SQL, STAGED_RAW_SQL, SalesTables, dimension_ctes_sql
from salesmart.plans.loaded import LoadedTables

RANGE_START = dt.date(2025, 4, 1)
RANGE_END = dt.date(2025, 6, 30)
CITY_CODES = ["KT01", "KT04"]


def daily_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per transaction day over the loaded lines."""
    return R.daily_sales(LoadedTables(spark, folder).lines)


def daily_sales_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales from 2025-04-01 to 2025-06-30, both included."""
    return R.daily_sales(R.filter_date_range(LoadedTables(spark, folder).lines, RANGE_START, RANGE_END))


def _chosen_city_lines(t: LoadedTables) -> DataFrame:
    kota = t.current_dimension("dim_kota")
    return R.filter_cities(t.lines, kota, R.city_names(kota, CITY_CODES))


def sales_in_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per city for the cities currently named like KT01 and KT04."""
    return R.daily_sales_by_city(_chosen_city_lines(LoadedTables(spark, folder)))


def monthly_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales against the company target in force."""
    t = LoadedTables(spark, folder)
    return R.monthly_target_attainment(t.lines, t.targets)


def month_to_date_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-date sales against the month's company target, per sales day."""
    t = LoadedTables(spark, folder)
    return R.month_to_date_attainment(t.lines, t.targets)


def person_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Each salesperson's monthly sales against their own target in force."""
    t = LoadedTables(spark, folder)
    return R.person_target_attainment(t.lines, t.targets)


def latest_sales_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The target in force per salesperson and month, with its number of revisions."""
    return R.targets_in_force(LoadedTables(spark, folder).targets)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest customers by sales, named from the current customer dimension."""
    t = LoadedTables(spark, folder)
    return R.top_customers(t.lines, t.current_dimension("dim_customer"))


def top_customers_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Top customers within 2025-04-01..2025-06-30 and the KT01/KT04 city names."""
    t = LoadedTables(spark, folder)
    lines = R.filter_date_range(_chosen_city_lines(t), RANGE_START, RANGE_END)
    return R.top_customers(lines, t.current_dimension("dim_customer"))


def monthly_sales_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per salesperson, named from the current salesperson dimension."""
    t = LoadedTables(spark, folder)
    return R.monthly_sales_by_person(t.lines, t.current_dimension("dim_employee_sales"))


def monthly_sales_by_person_city(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per salesperson and city."""
    return R.monthly_sales_by_person_city(LoadedTables(spark, folder).lines)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and amounts per customer."""
    return R.sales_by_customer(LoadedTables(spark, folder).lines)


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and amounts per product and unit, with the current product attributes."""
    t = LoadedTables(spark, folder)
    return R.sales_by_product(t.lines, t.current_dimension("dim_barang"))


def sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and amounts per city, with the current city name."""
    t = LoadedTables(spark, folder)
    return R.sales_by_city(t.lines, t.current_dimension("dim_kota"))


def sales_by_tax_code(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and amounts per tax code, with the current category and rate."""
    t = LoadedTables(spark, folder)
    return R.sales_by_tax_code(t.lines, t.current_dimension("dim_pajak"))


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities and amounts per sales channel, with the current channel name."""
    t = LoadedTables(spark, folder)
    return R.sales_by_channel(t.lines, t.current_dimension("dim_panel"))


def daily_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per day and city."""
    return R.daily_sales_by_city(LoadedTables(spark, folder).lines)


def salesperson_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Salespeople ranked by sales within each month."""
    return R.salesperson_monthly_rank(LoadedTables(spark, folder).lines)


def customer_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """First and last purchase, lines, invoices and sales per customer."""
    return R.customer_purchase_summary(LoadedTables(spark, folder).lines)


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty products that sold the most standard units."""
    return R.product_sales_ranking(LoadedTables(spark, folder).lines)


def tax_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Tax base and tax per month and tax code."""
    return R.tax_summary_monthly(LoadedTables(spark, folder).lines)


def discount_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Discount components and discount share per month."""
    return R.discount_summary_monthly(LoadedTables(spark, folder).lines)


def invoice_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dates, customers and amounts per invoice."""
    return R.invoice_summary(LoadedTables(spark, folder).lines)


def sales_per_workday_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per working day of the calendar."""
    t = LoadedTables(spark, folder)
    return R.sales_per_workday_monthly(t.lines, t.calendar())


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by day of week with the calendar's Indonesian names."""
    t = LoadedTables(spark, folder)
    return R.sales_by_weekday(t.lines, t.calendar())


def sales_cube_city_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by city and channel with both subtotals and a grand total."""
    return R.sales_cube_city_channel(LoadedTables(spark, folder).lines)


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buying and first-time customers per month."""
    return R.monthly_active_customers(LoadedTables(spark, folder).lines)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly unit price range per product and unit."""
    return R.product_price_history(LoadedTables(spark, folder).lines)


def channel_share_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales channel's share of monthly sales."""
    return R.channel_share_monthly(LoadedTables(spark, folder).lines)


def returns_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales, returns and return rate over the loaded lines."""
    return R.returns_by_month(LoadedTables(spark, folder).lines)


def customer_cohorts_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of customers by month of first purchase over the loaded lines."""
    return R.customer_cohorts_monthly(LoadedTables(spark, folder).lines)


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's sales per salesperson from a trend over recent months."""
    t = LoadedTables(spark, folder)
    return R.monthly_sales_forecast(t.lines, t.targets)


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes recorded by the incremental load, old and new side by side."""
    t = SalesTables(spark, folder)
    initial_mark = t.initial_dimension("dim_customer").agg(F.max("valid_start")).scalar()
    return R.customer_change_log(t.current_dimension("dim_customer"), initial_mark)


def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return sketches.approx_distinct_customers(LoadedTables(spark, folder).lines)


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net line value per month."""
    return sketches.approx_line_value_quantiles(LoadedTables(spark, folder).lines)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products on at least one percent of the lines, with their line counts."""
    return sketches.frequent_products(LoadedTables(spark, folder).lines)


def star_join_active(spark: SparkSession, folder: str) -> DataFrame:
    """The first-load fact with the current attributes of the six first-load dimensions."""
    t = SalesTables(spark, folder)
    dims = {name: t.initial_dimension(name) for name in (
        "dim_customer", "dim_barang", "dim_employee_sales", "dim_kota", "dim_pajak", "dim_panel")}
    return star_join(fact_projection(t.raw_staged), dims)


# -- the same reports in DuckDB SQL, over views raw_sales, src_sales and sales_targets --------

def _sql(body: str, *dims: str, ctes: tuple[str, ...] = ()) -> str:
    """`body` (a SELECT) over the loaded lines, the named dimensions and extra CTEs."""
    parts = [LINES_CTE_SQL, *[dimension_ctes_sql(d) for d in dims], _COMMON_CTES, *ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body


_COMMON_CTES = """month_lines AS (SELECT *, CAST(date_trunc('month', tgl_referensi) AS DATE) AS month FROM lines),
targets_in_force AS (
  SELECT kode_sales, target_month, target_amount, set_at, revisions FROM (
    SELECT *, row_number() OVER (PARTITION BY kode_sales, target_month ORDER BY set_at DESC, target_amount DESC) AS rn,
           count(*) OVER (PARTITION BY kode_sales, target_month) AS revisions
    FROM (SELECT DISTINCT TRIM(kode_sales, ' ') AS kode_sales, target_month, target_amount, set_at FROM sales_targets))
  WHERE rn = 1),
monthly_targets AS (SELECT target_month AS month, CAST(sum(target_amount) AS DECIMAL(30,4)) AS target
                    FROM targets_in_force GROUP BY 1)"""

_TOTALS = """CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(quantity_standart) AS BIGINT) AS quantity_std,
  CAST(sum(total) AS DECIMAL(30,4)) AS sales, CAST(sum(sub_total_diskon_amount) AS DECIMAL(30,4)) AS discount,
  CAST(sum(sub_total_net_amount) AS DECIMAL(30,4)) AS net, CAST(sum(pajak_amount) AS DECIMAL(30,4)) AS tax,
  count(*) AS line_count"""

_SALES = "CAST(sum(total) AS DECIMAL(30,4)) AS sales, count(*) AS line_count"


def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN CAST({part} AS DOUBLE) * 100.0 / CAST({whole} AS DOUBLE) END"


_CITY_FILTER = """chosen_names AS (SELECT DISTINCT nama_kota FROM dim_kota_active WHERE kode_kota IN ('KT01', 'KT04')),
chosen_codes AS (SELECT DISTINCT kode_kota FROM dim_kota_active WHERE nama_kota IN (SELECT nama_kota FROM chosen_names))"""


def _top_customers_sql(where: str) -> tuple[str, str]:
    per = f"""per AS (SELECT kode_konsumen, CAST(sum(total) AS DECIMAL(30,4)) AS sales,
                 CAST(sum(sub_total_net_amount) AS DECIMAL(30,4)) AS net,
                 CAST(sum(sub_total_diskon_amount) AS DECIMAL(30,4)) AS discount
          FROM lines WHERE kode_konsumen IS NOT NULL {where} GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY sales DESC NULLS LAST, kode_konsumen ASC) AS INTEGER) AS rank FROM per)"""
    select = f"""SELECT r.rank, r.kode_konsumen, c.nama_konsumen, r.sales, r.net, r.discount, {_pct_sql('r.discount', 'r.sales')} AS discount_pct
FROM ranked r LEFT JOIN dim_customer_active c ON c.kode_konsumen = r.kode_konsumen
WHERE r.rank <= 10"""
    return per, select


DAILY_SALES_TREND_SQL = _sql(f"SELECT tgl_referensi, {_SALES} FROM lines GROUP BY 1")
DAILY_SALES_IN_RANGE_SQL = _sql(
    f"SELECT tgl_referensi, {_SALES} FROM lines WHERE tgl_referensi BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' GROUP BY 1"
)
MONTHLY_TARGET_ATTAINMENT_SQL = _sql(f"""
SELECT m.month, m.sales, t.target, {_pct_sql('m.sales', 't.target')} AS attainment_pct
FROM (SELECT month, CAST(sum(total) AS DECIMAL(30,4)) AS sales FROM month_lines GROUP BY 1) m
LEFT JOIN monthly_targets t ON t.month = m.month""")
_TOP_PER, _TOP_SELECT = _top_customers_sql("")
TOP_CUSTOMERS_SQL = _sql(_TOP_SELECT, "dim_customer", ctes=(_TOP_PER,))
_TOPF_PER, _TOPF_SELECT = _top_customers_sql(
    "AND tgl_referensi BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AND kode_kota IN (SELECT kode_kota FROM chosen_codes)"
)
TOP_CUSTOMERS_FILTERED_SQL = _sql(_TOPF_SELECT, "dim_customer", "dim_kota", ctes=(_CITY_FILTER, _TOPF_PER))
MONTHLY_SALES_BY_PERSON_SQL = _sql("""
SELECT m.month, m.kode_sales, e.nama_sales, m.sales, m.line_count
FROM (SELECT month, kode_sales, CAST(sum(total) AS DECIMAL(30,4)) AS sales, count(*) AS line_count
      FROM month_lines GROUP BY 1, 2) m
LEFT JOIN dim_employee_sales_active e ON e.kode_sales = m.kode_sales""", "dim_employee_sales")
SALES_IN_CITIES_SQL = _sql(f"""
SELECT tgl_referensi, kode_kota, {_SALES} FROM lines WHERE kode_kota IN (SELECT kode_kota FROM chosen_codes) GROUP BY 1, 2""",
    "dim_kota", ctes=(_CITY_FILTER,))
SALES_BY_CUSTOMER_SQL = _sql(f"SELECT kode_konsumen, {_TOTALS} FROM lines GROUP BY 1")
SALES_BY_PRODUCT_SQL = _sql(f"""
SELECT l.kode_barang, l.satuan, l.satuan_standart, b.nama_jenis_barang, b.quantity_standart AS units_per_pack,
       l.quantity, l.quantity_std, l.sales, l.discount, l.net, l.tax, l.line_count
FROM (SELECT kode_barang, satuan, satuan_standart, {_TOTALS} FROM lines GROUP BY 1, 2, 3) l
LEFT JOIN dim_barang_active b ON b.kode_barang IS NOT DISTINCT FROM l.kode_barang
  AND b.satuan IS NOT DISTINCT FROM l.satuan AND b.satuan_standart IS NOT DISTINCT FROM l.satuan_standart""", "dim_barang")
SALES_BY_CITY_SQL = _sql(f"""
SELECT l.kode_kota, k.nama_kota, l.quantity, l.quantity_std, l.sales, l.discount, l.net, l.tax, l.line_count
FROM (SELECT kode_kota, {_TOTALS} FROM lines GROUP BY 1) l LEFT JOIN dim_kota_active k ON k.kode_kota = l.kode_kota""",
    "dim_kota")
SALES_BY_TAX_CODE_SQL = _sql(f"""
SELECT l.pajak, p.kategori_pajak, p.persen, l.quantity, l.quantity_std, l.sales, l.discount, l.net, l.tax, l.line_count
FROM (SELECT pajak, {_TOTALS} FROM lines GROUP BY 1) l LEFT JOIN dim_pajak_active p ON p.pajak = l.pajak""", "dim_pajak")
SALES_BY_CHANNEL_SQL = _sql(f"""
SELECT l.kode_panel, p.nama_panel, l.quantity, l.quantity_std, l.sales, l.discount, l.net, l.tax, l.line_count
FROM (SELECT kode_panel, {_TOTALS} FROM lines GROUP BY 1) l LEFT JOIN dim_panel_active p ON p.kode_panel = l.kode_panel""",
    "dim_panel")
DAILY_SALES_BY_CITY_SQL = _sql(f"SELECT tgl_referensi, kode_kota, {_SALES} FROM lines GROUP BY 1, 2")
MONTHLY_SALES_BY_PERSON_CITY_SQL = _sql(f"SELECT month, kode_sales, kode_kota, {_SALES} FROM month_lines GROUP BY 1, 2, 3")
MONTH_TO_DATE_ATTAINMENT_SQL = _sql(f"""
SELECT d.tgl_referensi, d.month, d.mtd_sales, t.target, {_pct_sql('d.mtd_sales', 't.target')} AS mtd_pct
FROM (SELECT tgl_referensi, month,
             CAST(sum(sales) OVER (PARTITION BY month ORDER BY tgl_referensi) AS DECIMAL(30,4)) AS mtd_sales
      FROM (SELECT tgl_referensi, month, sum(total) AS sales FROM month_lines GROUP BY 1, 2)) d
LEFT JOIN monthly_targets t ON t.month = d.month""")
PERSON_TARGET_ATTAINMENT_SQL = _sql(f"""
SELECT COALESCE(s.month, t.month) AS month, COALESCE(s.kode_sales, t.kode_sales) AS kode_sales, s.sales, t.target,
       {_pct_sql('s.sales', 't.target')} AS attainment_pct
FROM (SELECT month, kode_sales, CAST(sum(total) AS DECIMAL(30,4)) AS sales FROM month_lines
      WHERE kode_sales IS NOT NULL GROUP BY 1, 2) s
FULL OUTER JOIN (SELECT target_month AS month, kode_sales, target_amount AS target FROM targets_in_force
                 WHERE target_month IN (SELECT DISTINCT month FROM month_lines)) t
  ON s.month = t.month AND s.kode_sales = t.kode_sales""")
LATEST_SALES_TARGETS_SQL = "WITH " + _COMMON_CTES.split("monthly_targets AS")[0].rstrip().rstrip(",").replace(
    "month_lines AS (SELECT *, CAST(date_trunc('month', tgl_referensi) AS DATE) AS month FROM lines),\n", ""
) + "\nSELECT * FROM targets_in_force"
SALESPERSON_MONTHLY_RANK_SQL = _sql("""
SELECT month, kode_sales, sales, CAST(rank() OVER (PARTITION BY month ORDER BY sales DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM (SELECT month, kode_sales, CAST(sum(total) AS DECIMAL(30,4)) AS sales FROM month_lines
      WHERE kode_sales IS NOT NULL GROUP BY 1, 2)""")
CUSTOMER_PURCHASE_SUMMARY_SQL = _sql("""
SELECT kode_konsumen, min(tgl_referensi) AS first_date, max(tgl_referensi) AS last_date, count(*) AS line_count,
       count(DISTINCT no_referensi) AS invoice_count, CAST(sum(total) AS DECIMAL(30,4)) AS sales,
       count(DISTINCT tgl_referensi) AS active_days
FROM lines WHERE kode_konsumen IS NOT NULL GROUP BY 1""")
PRODUCT_SALES_RANKING_SQL = _sql("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantity_std DESC NULLS LAST, kode_barang) AS INTEGER) AS rank, kode_barang,
         quantity_std, sales
  FROM (SELECT kode_barang, CAST(sum(quantity_standart) AS BIGINT) AS quantity_std, CAST(sum(total) AS DECIMAL(30,4)) AS sales
        FROM lines WHERE kode_barang IS NOT NULL GROUP BY 1))
WHERE rank <= 20""")
TAX_SUMMARY_MONTHLY_SQL = _sql("""
SELECT month, pajak, CAST(sum(sub_total_net_amount) AS DECIMAL(30,4)) AS net, CAST(sum(pajak_amount) AS DECIMAL(30,4)) AS tax,
       CAST(sum(sub_total_net_pajak_amount) AS DECIMAL(30,4)) AS gross_with_tax, count(*) AS line_count
FROM month_lines GROUP BY 1, 2""")
_DISCOUNTS = ", ".join(
    f"CAST(sum({c}) AS DECIMAL(30,4)) AS {c}" for c in (
        "diskon_1_amount", "diskon_2_amount", "diskon_3_amount", "diskon_4_amount", "diskon_5_amount",
        "diskon_6_amount", "diskon_akhir_amount", "sub_total_diskon_amount")
)
DISCOUNT_SUMMARY_MONTHLY_SQL = _sql(f"""
SELECT *, {_pct_sql('sub_total_diskon_amount', 'sales')} AS discount_pct
FROM (SELECT month, {_DISCOUNTS}, CAST(sum(total) AS DECIMAL(30,4)) AS sales FROM month_lines GROUP BY 1)""")
INVOICE_SUMMARY_SQL = _sql("""
SELECT no_referensi, min(tgl_referensi) AS first_date, max(tgl_referensi) AS last_date,
       count(DISTINCT kode_konsumen) AS customer_count, count(*) AS line_count, CAST(sum(total) AS DECIMAL(30,4)) AS sales,
       CAST(sum(sub_total_net_amount) AS DECIMAL(30,4)) AS net, CAST(sum(pajak_amount) AS DECIMAL(30,4)) AS tax,
       CAST(sum(sub_total_net_pajak_amount) AS DECIMAL(30,4)) AS net_with_tax
FROM lines WHERE no_referensi IS NOT NULL GROUP BY 1""")
_WORKDAYS = """cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
workdays AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (WHERE dayofweek(day) <> 0) AS workdays
             FROM cal GROUP BY 1)"""
SALES_PER_WORKDAY_MONTHLY_SQL = _sql("""
SELECT s.month, s.sales, coalesce(w.workdays, 0) AS workdays, CAST(s.sales AS DOUBLE) / w.workdays AS sales_per_workday, s.selling_days
FROM (SELECT month, CAST(sum(total) AS DECIMAL(30,4)) AS sales, count(DISTINCT tgl_referensi) AS selling_days
      FROM month_lines GROUP BY 1) s LEFT JOIN workdays w ON w.month = s.month""", ctes=(_WORKDAYS,))
SALES_BY_WEEKDAY_SQL = _sql("""
SELECT CAST(dayofweek(tgl_referensi) + 1 AS INTEGER) AS day_of_week,
       ['Minggu', 'Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu'][dayofweek(tgl_referensi) + 1] AS day_of_week_name_id,
       dayofweek(tgl_referensi) <> 0 AS is_workday, CAST(sum(total) AS DECIMAL(30,4)) AS sales, count(*) AS line_count,
       count(DISTINCT tgl_referensi) AS selling_days
FROM lines GROUP BY 1, 2, 3""")
SALES_CUBE_CITY_CHANNEL_SQL = _sql("""
SELECT CASE grouping(kode_kota, kode_panel) WHEN 0 THEN 'city_channel' WHEN 1 THEN 'city' WHEN 2 THEN 'channel'
            ELSE 'total' END AS grouping_level,
       kode_kota, kode_panel, CAST(sum(total) AS DECIMAL(30,4)) AS sales, count(*) AS line_count
FROM lines GROUP BY CUBE (kode_kota, kode_panel)""")
MONTHLY_ACTIVE_CUSTOMERS_SQL = _sql("""
SELECT m.month,
       (SELECT count(DISTINCT kode_konsumen) FROM month_lines x WHERE x.month = m.month) AS active_customers,
       (SELECT count(*) FROM firsts f WHERE f.first_month = m.month) AS new_customers
FROM (SELECT DISTINCT month FROM month_lines) m""",
    ctes=("firsts AS (SELECT kode_konsumen, min(month) AS first_month FROM month_lines WHERE kode_konsumen IS NOT NULL GROUP BY 1)",))
PRODUCT_PRICE_HISTORY_SQL = _sql("""
SELECT kode_barang, satuan, month, min(harga_unit) AS min_price, max(harga_unit) AS max_price, count(*) AS line_count
FROM month_lines WHERE kode_barang IS NOT NULL GROUP BY 1, 2, 3""")
CHANNEL_SHARE_MONTHLY_SQL = _sql(f"""
SELECT month, kode_panel, sales, {_pct_sql('sales', 'sum(sales) OVER (PARTITION BY month)')} AS share_pct
FROM (SELECT month, kode_panel, CAST(sum(total) AS DECIMAL(30,4)) AS sales FROM month_lines GROUP BY 1, 2)""")
APPROX_LINE_VALUE_COUNTS_SQL = _sql("""
SELECT month, count(sub_total_net_amount) AS n FROM month_lines GROUP BY 1 HAVING count(sub_total_net_amount) > 0""")
RETURNS_BY_MONTH_SQL = _sql(f"""
SELECT *, {_pct_sql('-returns', 'gross_sales')} AS return_rate_pct
FROM (SELECT month, count(*) FILTER (WHERE upper(ref) = 'JUAL') AS sale_lines,
             count(*) FILTER (WHERE upper(ref) = 'RETUR') AS return_lines,
             count(*) FILTER (WHERE ref IS NULL OR upper(ref) NOT IN ('JUAL', 'RETUR')) AS other_lines,
             CAST(sum(total) FILTER (WHERE upper(ref) = 'JUAL') AS DECIMAL(30,4)) AS gross_sales,
             CAST(sum(total) FILTER (WHERE upper(ref) = 'RETUR') AS DECIMAL(30,4)) AS returns,
             CAST(sum(total) AS DECIMAL(30,4)) AS net_sales
      FROM month_lines GROUP BY 1)""")
CUSTOMER_CHANGE_LOG_SQL = "WITH " + LINES_CTE_SQL + ",\n" + dimension_ctes_sql("dim_customer") + """
SELECT c.kode_konsumen, CAST(c.valid_end AS DATE) AS change_date, c.nama_konsumen AS old_nama,
       c.alamat_konsumen AS old_alamat, n.nama_konsumen AS new_nama, n.alamat_konsumen AS new_alamat
FROM dim_customer c JOIN dim_customer n ON n.kode_konsumen = c.kode_konsumen AND n.valid_start = c.valid_end
WHERE NOT c.is_active AND c.valid_end > (SELECT CAST(max(d) AS TIMESTAMP) FROM dim_customer_initial)"""

_STAR_DIMS = ("dim_customer", "dim_barang", "dim_employee_sales", "dim_kota", "dim_pajak", "dim_panel")
STAR_JOIN_ACTIVE_SQL = "WITH stg_raw AS (\n" + STAGED_RAW_SQL + "\n),\nlines AS (SELECT * FROM stg_raw),\n" + ",\n".join(
    dimension_ctes_sql(d) for d in _STAR_DIMS
) + """
SELECT f.unique_key, f.tgl_referensi, f.kode_konsumen, c.nama_konsumen, c.alamat_konsumen, f.kode_panel, p.nama_panel,
       f.kode_sales, e.nama_sales, f.pajak, t.kategori_pajak, t.persen, f.kode_barang, f.satuan, f.satuan_standart,
       b.nama_jenis_barang, b.quantity_standart AS units_per_pack, f.kode_kota, k.nama_kota, f.quantity, f.total,
       f.sub_total_net_amount, f.pajak_amount
FROM stg_raw f
LEFT JOIN dim_customer_initial c ON c.kode_konsumen = f.kode_konsumen
LEFT JOIN dim_panel_initial p ON p.kode_panel = f.kode_panel
LEFT JOIN dim_employee_sales_initial e ON e.kode_sales = f.kode_sales
LEFT JOIN dim_pajak_initial t ON t.pajak = f.pajak
LEFT JOIN dim_kota_initial k ON k.kode_kota = f.kode_kota
LEFT JOIN dim_barang_initial b ON b.kode_barang IS NOT DISTINCT FROM f.kode_barang
  AND b.satuan IS NOT DISTINCT FROM f.satuan AND b.satuan_standart IS NOT DISTINCT FROM f.satuan_standart"""
CUSTOMER_COHORTS_MONTHLY_SQL = _sql("""
SELECT a.cohort_month, a.month, CAST(datediff('month', a.cohort_month, a.month) AS INTEGER) AS months_since,
       a.customers, s.cohort_size, a.customers * 100.0 / s.cohort_size AS retention_pct
FROM (SELECT f.cohort_month, m.month, count(*) AS customers
      FROM (SELECT DISTINCT kode_konsumen, month FROM month_lines WHERE kode_konsumen IS NOT NULL) m
      JOIN firsts f USING (kode_konsumen) GROUP BY 1, 2) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1) s USING (cohort_month)""",
    ctes=("firsts AS (SELECT kode_konsumen, min(month) AS cohort_month FROM month_lines "
          "WHERE kode_konsumen IS NOT NULL GROUP BY 1)",))
