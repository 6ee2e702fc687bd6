"""Reports read the stored fact once, by month, and never a stale one."""

from __future__ import annotations

import re

from salesmart.plans import reporting
from salesmart.plans.loaded import LoadedTables
from salesmart.sources.tables import read_export, read_raw, scratch_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_report_reads_only_its_months(spark, tables_root):
    scans = re.findall(r"PartitionFilters: \[(.*?)\]", plan(reporting.daily_sales_in_range(spark, f"{tables_root}/sf0.01")))
    assert len(scans) == 1 and "tgl_month" in scans[0]


def test_city_report_scans_fact_and_dimension_once(spark, tables_root):
    report = plan(reporting.sales_by_city(spark, f"{tables_root}/sf0.01"))
    assert len(re.findall("FileScan", report)) == 2 and "BroadcastHashJoin" in report


def test_changed_sources_are_loaded_anew(spark, tables_root):
    folder = scratch_dir(spark, "changing")
    read_raw(spark, f"{tables_root}/sf0.001/raw_sales.parquet").write.parquet(f"{folder}/raw_sales.parquet")
    export = read_export(spark, f"{tables_root}/sf0.001/src_sales.parquet")
    export.limit(0).write.parquet(f"{folder}/src_sales.parquet")
    before = LoadedTables(spark, folder).lines.count()
    assert LoadedTables(spark, folder).warehouse is LoadedTables(spark, folder).warehouse
    export.write.mode("append").parquet(f"{folder}/src_sales.parquet")
    assert LoadedTables(spark, folder).lines.count() > before
