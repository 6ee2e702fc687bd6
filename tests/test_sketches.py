"""Approximate summaries against exact answers on the loaded lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from salesmart.operators import sketches
from salesmart.operators.reports import with_month
from salesmart.plans.inputs import SalesTables


@pytest.fixture(scope="module")
def lines(spark, tables_root):
    return SalesTables(spark, f"{tables_root}/sf0.1").lines.checkpoint()


def test_distinct_customers_within_five_percent(lines):
    exact = {r.month: r.n for r in with_month(lines).groupBy("month").agg(F.countDistinct("kode_konsumen").alias("n")).collect()}
    approx = {r.month: r.approx_customers for r in sketches.approx_distinct_customers(lines).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_one_percent_of_rank(lines):
    values = {}
    for r in with_month(lines).filter(F.col("sub_total_net_amount").isNotNull()).select("month", "sub_total_net_amount").collect():
        values.setdefault(r.month, []).append(r.sub_total_net_amount)
    for r in sketches.approx_line_value_quantiles(lines).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_frequent_products_are_exactly_the_heavy_hitters(lines):
    n = lines.count()
    exact = {r.kode_barang: r["count"] for r in lines.filter("kode_barang IS NOT NULL").groupBy("kode_barang").count().collect()}
    got = {r.kode_barang: r.est_lines for r in sketches.frequent_products(lines).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)
