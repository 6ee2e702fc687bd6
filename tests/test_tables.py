"""Calendar, segment tables, sinks and the declared checks on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import raw_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.operators.dimensions import dim_date
from salesmart.operators.quality import check_not_null, check_unique
from salesmart.operators.staging import stage_sales
from salesmart.sources.sinks import sink_append, sink_merge, sink_table
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import scratch_dir


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 4018
    assert cal.filter(~F.col("is_workday")).count() == 574
    rows = {r.date_day: r for r in cal.filter(F.col("date_day").isin(dt.date(2025, 5, 10), dt.date(2025, 5, 11))).collect()}
    sat, sun = rows[dt.date(2025, 5, 10)], rows[dt.date(2025, 5, 11)]
    assert (sat.day_of_week_name_id, sat.month_name_id, sat.is_workday) == ("Sabtu", "Mei", True)
    assert (sun.day_of_week_name_id, sun.month_name_id, sun.is_workday) == ("Minggu", "Mei", False)
    first = cal.first()
    assert first.date_day == dt.date(2020, 1, 1) and first.day_of_week == 4 and first.quarter_end_date == dt.date(2020, 3, 31)


def test_segments_hide_uncommitted_writes(spark):
    table = SegmentTable(spark, scratch_dir(spark, "seg"), spark.createDataFrame([], "k int, v string").schema)
    table.append(spark.createDataFrame([(1, "a")], "k int, v string"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table.append(spark.createDataFrame([(9, "partial")], "k int, v string"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    table.append(spark.createDataFrame([(2, "b")], "k int, v string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "b")]
    before = table.snapshot()
    table.replace(spark.createDataFrame([(3, "c")], "k int, v string"))
    assert [tuple(r) for r in table.read().collect()] == [(3, "c")]
    assert sorted(tuple(r) for r in table.read(before).collect()) == [(1, "a"), (2, "b")]


def test_sinks(spark):
    schema = "k int, v string"
    table = SegmentTable(spark, scratch_dir(spark, "sink"), spark.createDataFrame([], schema).schema)
    sink_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), table)
    sink_merge(table, spark.createDataFrame([(2, "c"), (3, "d")], schema), "k")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (2, "c"), (3, "d")]
    sink_append(spark.createDataFrame([(3, "d")], schema), table)
    assert table.read().count() == 4


def test_not_null_and_unique_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "c string")
    assert check_not_null(df, "t", ["c"]).first().failures == 2
    assert check_unique(df, "t", "c").first().failures == 1


def test_strict_staging_raises_on_junk(spark):
    bad = raw_rows(spark, [{"total_mu": "#N/A"}])
    assert stage_sales(bad).first().total is None
    with pytest.raises(PySparkException):
        stage_sales(bad, strict_mode=True).select("total").collect()
    ok = raw_rows(spark, [{"total_mu": " 1,000.50 "}])
    assert stage_sales(ok, strict_mode=True).first().total == 1000.5


def test_compaction_keeps_the_rows(spark):
    schema = "k int, v string"
    table = SegmentTable(spark, scratch_dir(spark, "compact"), spark.createDataFrame([], schema).schema)
    for i in range(3):
        table.append(spark.createDataFrame([(i, str(i)), (i, str(i))], schema))
    before = sorted(tuple(r) for r in table.read().collect())
    assert len(table.snapshot()) == 3
    assert table.compact() is not None
    assert len(table.snapshot()) == 1
    assert sorted(tuple(r) for r in table.read().collect()) == before
    assert table.compact() is None
