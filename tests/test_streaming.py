"""Streams over a landing folder equal the batch loads, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.reports import daily_sales
from salesmart.operators.staging import stage_sales
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import EXPORT_NAMES, struct
from salesmart.sources.store import SegmentTable
from salesmart.sources.tables import read_export, read_raw, scratch_dir
from salesmart.streaming.ingest import append_batch, daily_sales_stream, ingest_stream, upsert_stream


@pytest.fixture(scope="module")
def landing(spark, tables_root):
    """The export split into three files in a new folder, one micro-batch each."""
    path = scratch_dir(spark, "landing")
    read_export(spark, f"{tables_root}/sf0.01/src_sales.parquet").repartitionByRange(3, "no_urut").write.parquet(path)
    return path


def seeded(spark, tables_root):
    wh = Warehouse(spark, scratch_dir(spark, "stream_wh"))
    wh.adopt_raw(read_raw(spark, f"{tables_root}/sf0.01/raw_sales.parquet"))
    return wh


def export_rows(df):
    return df.select(*EXPORT_NAMES)


def test_stream_ingest_equals_batch_load(spark, tables_root, landing):
    streamed = seeded(spark, tables_root)
    checkpoint = scratch_dir(spark, "ckpt")
    ingest_stream(streamed, landing, checkpoint)
    batch = seeded(spark, tables_root)
    batch.load_raw(read_export(spark, landing))
    a, b = streamed.read("raw_sales"), batch.read("raw_sales")
    assert a.count() == b.count()
    assert export_rows(a).exceptAll(export_rows(b)).count() == 0
    assert a.select("unique_key").distinct().count() == a.count()
    ingest_stream(streamed, landing, checkpoint)
    assert streamed.read("raw_sales").count() == a.count()


def test_replayed_batch_is_not_appended_twice(spark, tables_root, landing):
    wh = seeded(spark, tables_root)
    batch = read_export(spark, landing).filter("tgl_ref LIKE '%/06/2025%'")
    first = append_batch(wh, batch, 0, "a").count()
    again = append_batch(wh, batch, 0, "a").count()
    assert first == again
    assert wh.read("raw_sales").count() == 6459 + first
    wh.compact(("raw_sales",))
    assert append_batch(wh, batch, 0, "a").count() == first
    assert wh.read("raw_sales").count() == 6459 + first
    assert append_batch(wh, batch.limit(7), 0, "b").count() == 7
    assert wh.read("raw_sales").count() == 6459 + first + 7


def test_stream_upsert_equals_batch_merge(spark, tables_root, landing):
    streamed = seeded(spark, tables_root)
    streamed.load_fact()
    upsert_stream(streamed, landing, scratch_dir(spark, "ckpt_fact"))
    fact = streamed.read("fact_transaction")
    raw = streamed.read("raw_sales")
    assert fact.count() == raw.count() == 6459 + 1469
    assert fact.select("unique_key").exceptAll(raw.select("unique_key")).count() == 0
    segments = streamed.tables["fact_transaction"].snapshot()
    streamed.merge_fact_rows(fact.limit(5))
    assert streamed.tables["fact_transaction"].snapshot() == segments
    assert streamed.read("fact_transaction").count() == fact.count()


def test_running_daily_sales_include_late_lines(spark, landing):
    out = SegmentTable(spark, scratch_dir(spark, "daily"), struct(
        [("tgl_referensi", "date"), ("sales", "decimal(30,4)"), ("line_count", "bigint")]))
    daily_sales_stream(spark, landing, scratch_dir(spark, "ckpt_daily"), out)
    batch = daily_sales(stage_sales(read_export(spark, landing)).filter(F.col("tgl_referensi").isNotNull()))
    got = out.read()
    assert got.count() == batch.count()
    assert got.exceptAll(batch.select(*got.columns)).count() == 0
