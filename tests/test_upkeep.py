"""Undoing a refresh, compaction, removal of old segments and stored daily totals."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from helpers import export_rows, raw_rows
from pyspark.sql import functions as F

from salesmart.operators import reports, totals
from salesmart.operators.fact import fact_projection
from salesmart.operators.staging import stage_sales
from salesmart.plans import loading
from salesmart.plans.warehouse import FACT_LAYOUT, Warehouse
from salesmart.schemas import FACT_SCHEMA
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import scratch_dir

# Made-up exports: C1 changes its name in the second, which also brings C2.
FIRST = [{"no_urut": 1.0, "tgl_ref": "05/05/2025"}, {"no_urut": 2.0, "tgl_ref": "06/05/2025", "kode_sales": None}]
SECOND = [{"no_urut": 3.0, "tgl_ref": "07/05/2025", "nama_cust": "toko b"}, {"no_urut": 4.0, "tgl_ref": "07/06/2025", "kode_cust": "C2"}]


def contents(wh):
    return {name: sorted(map(str, wh.read(name).collect())) for name in wh.tables}


def test_an_undone_refresh_leaves_no_trace(spark):
    wh = Warehouse(spark, scratch_dir(spark, "undo"))
    wh.refresh(export_rows(spark, FIRST))
    before = contents(wh)
    wh.refresh(export_rows(spark, SECOND))
    assert wh.read("dim_customer").count() == 3 and contents(wh) != before
    assert wh.undo_refresh() and contents(wh) == before
    wh.refresh(export_rows(spark, SECOND[:1]))  # the corrected export
    assert wh.read("fact_transaction").count() == 3 and wh.read("dim_customer").filter("is_active").first().nama_konsumen == "TOKO B"
    assert wh.undo_refresh() and contents(wh) == before
    assert wh.undo_refresh() and wh.read("raw_sales").count() == 0
    assert not wh.undo_refresh()


def test_an_undo_that_stopped_is_run_again(spark, monkeypatch):
    wh = Warehouse(spark, scratch_dir(spark, "undo_again"))
    wh.refresh(export_rows(spark, FIRST))
    before = contents(wh)
    wh.refresh(export_rows(spark, SECOND))
    with monkeypatch.context() as patch:
        patch.setattr(wh.tables["dim_customer"], "restore", lambda snapshot: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.undo_refresh()
    assert wh.undo_refresh() and contents(wh) == before


def test_a_refresh_without_new_lines_is_undone_alone(spark):
    wh = Warehouse(spark, scratch_dir(spark, "undo_nothing"))
    wh.refresh(export_rows(spark, FIRST))
    before = contents(wh)
    wh.refresh(export_rows(spark, FIRST))
    assert wh.undo_refresh() and contents(wh) == before


def test_compaction_leaves_few_files_and_every_row(spark):
    """Four loads over two months; files of three rows, and one day of eight rows that has to be split."""
    table = SegmentTable(spark, scratch_dir(spark, "few_files"), FACT_SCHEMA, replace(FACT_LAYOUT, rows_per_file=3))
    dates = ["01/03/2025"] * 2 + ["02/03/2025"] * 2 + ["09/04/2025"] * 2 + [None]
    for load in range(4):
        rows = [{"no_urut": float(k), "unique_key": f"{load}-{k}", "tgl_ref": date} for k, date in enumerate(dates)]
        table.append(fact_projection(stage_sales(raw_rows(spark, rows).coalesce(1))))
    old, rows = table.snapshot(), sorted(map(str, table.read().collect()))
    assert min(r.files for r in table.file_counts().collect()) >= 4
    assert table.compact() and table.compact() is None
    for month in table.file_counts().collect():
        assert month.files <= 1 + 2 * month.row_count / 3
    assert sorted(map(str, table.read().collect())) == rows == sorted(map(str, table.read(old).collect()))

    assert table.remove_superseded(grace=dt.timedelta(hours=1)) == []
    assert SegmentTable(spark, table.path, FACT_SCHEMA, FACT_LAYOUT).remove_superseded() == []  # written by another
    assert sorted(table.remove_superseded()) == sorted(old)
    assert sorted(map(str, table.read().collect())) == rows
    with pytest.raises(ValueError):
        table.restore(old)


def test_the_compacted_fact_equals_its_first_load(spark, tables_root):
    folder = f"{tables_root}/sf0.001"
    found = {r.month: r for r in loading.fact_compaction(spark, folder).collect()}
    expected = loading.fact_initial_load(spark, folder).groupBy(F.trunc("tgl_referensi", "month").alias("month")).agg(F.count("*").alias("n"), F.sum("total").alias("s"))
    assert {m: (r.line_count, r.sales) for m, r in found.items()} == {r.month: (r.n, r.s) for r in expected.collect()}
    assert all(r.files_after == 1 <= r.files_before for r in found.values()) and any(r.files_before > 1 for r in found.values())


def test_charts_from_daily_totals_equal_the_fact(spark):
    wh = Warehouse(spark, scratch_dir(spark, "totals"))
    wh.refresh(export_rows(spark, FIRST))
    wh.refresh(export_rows(spark, SECOND))
    wh.recover_late_lines(export_rows(spark, [{"no_urut": 9.0, "tgl_ref": "06/05/2025", "total_mu": "7"}]))
    wh.add_daily_totals()
    fact = wh.read("fact_transaction")

    def agree():
        daily = wh.daily_totals()
        columns = ["tgl_referensi", "sales", "line_count"]
        assert sorted(map(tuple, totals.sales_per_day(daily).collect())) == sorted(map(tuple, reports.daily_sales(fact).select(*columns).collect()))
        people = {(r.month, r.code): r.sales for r in totals.sales_per_month(daily, "salesperson").collect()}
        assert people == {(r.month, r.kode_sales): r.sales for r in reports.with_month(fact).groupBy("month", "kode_sales").agg(F.sum("total").alias("sales")).collect()}

    agree()
    assert wh.compact()["raw_sales"]
    wh.add_daily_totals()
    assert len(wh.tables["daily_totals"].snapshot()) == 1
    agree()


def test_a_load_writes_whole_days_in_files_of_few_rows(spark):
    """Ten rows on five days of one month, and six on a single day of the next; files of about three rows."""
    table = SegmentTable(spark, scratch_dir(spark, "whole_days"), FACT_SCHEMA, replace(FACT_LAYOUT, rows_per_file=3))
    dates = [f"{1 + k // 2:02d}/03/2025" for k in range(10)] + ["07/04/2025"] * 6
    table.replace(fact_projection(stage_sales(raw_rows(spark, [{"no_urut": float(k), "tgl_ref": date} for k, date in enumerate(dates)]))))
    files = table.read(hidden=True).groupBy("tgl_month", F.input_file_name().alias("file")).agg(F.collect_set("tgl_referensi").alias("days"), F.count("*").alias("n")).collect()
    march = sorted((min(r.days), max(r.days), r.n) for r in files if r.tgl_month.month == 3)
    day = lambda d: dt.date(2025, 3, d)
    assert march == [(day(1), day(2), 4), (day(3), day(3), 2), (day(4), day(5), 4)]
    assert sum(r.n for r in files) == 16 and max(r.n for r in files) < 6
