"""Physical plans: partial top-1 before the shuffle, pruning, no Python in the hot path."""

from __future__ import annotations

import datetime as dt

import pytest

from salesmart.operators import reports as R
from salesmart.operators.dimensions import DIM_CUSTOMER
from salesmart.operators.scd2 import candidate_lines, latest_per_key
from salesmart.plans.inputs import SalesTables
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.tables import scratch_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, tables_root):
    return SalesTables(spark, f"{tables_root}/sf0.01")


def test_newest_line_per_key_is_limited_before_the_shuffle(tables):
    p = plan(latest_per_key(candidate_lines(tables.raw_staged, DIM_CUSTOMER), DIM_CUSTOMER.key))
    assert "WindowGroupLimit" in p


def test_reports_run_without_python_evaluation(tables):
    for df in (
        R.daily_sales(tables.lines),
        R.top_customers(tables.lines, tables.current_dimension("dim_customer")),
        R.sales_by_product(tables.lines, tables.current_dimension("dim_barang")),
        R.monthly_target_attainment(tables.lines, tables.targets),
    ):
        p = plan(df)
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_staging_reads_only_the_columns_it_needs(tables):
    p = plan(R.daily_sales(tables.raw_staged))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "tgl_ref" in scan and "total_mu" in scan and "nama_cust" not in scan


def test_raw_reads_prune_month_folders(spark, tables):
    wh = Warehouse(spark, scratch_dir(spark, "prune"))
    wh.adopt_raw(tables.raw)
    staged = wh.staged(after=dt.date(2025, 4, 30))
    assert "line_month" in plan(staged).split("PartitionFilters")[1].split("]")[0]
    assert staged.count() == tables.raw_staged.filter("tgl_referensi > date'2025-04-30'").count()
