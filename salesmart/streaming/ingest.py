"""Structured Streaming over the export: raw ingestion, running daily sales, fact upserts.

Each stream reads the export folder with the declared schema (no inference), keeps its
progress in a checkpoint folder and writes through `foreachBatch` into segment tables.
A micro-batch's raw segment is tagged with the stream's own id and the batch number, so a
batch replayed after a failure finds its committed segment and writes nothing twice, and
several streams can feed one warehouse.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.fact import fact_projection
from salesmart.operators.ingest import line_date, stamp_rows, watermark_filter
from salesmart.operators.reports import SUM_TYPE
from salesmart.operators.staging import stage_sales
from salesmart.plans.warehouse import Warehouse
from salesmart.schemas import SRC_SCHEMA, struct
from salesmart.sources.store import SegmentTable


def read_export_stream(spark: SparkSession, export_path: str, files_per_batch: int = 1) -> DataFrame:
    """The export folder as a stream of new Parquet files, declared schema."""
    return spark.readStream.schema(SRC_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(export_path)


_START_SCHEMA = struct([("mark", "date"), ("stream", "string")])


def stream_start(wh: Warehouse, checkpoint: str) -> tuple[dt.date | None, str]:
    """The raw mark when the stream first started, and the stream's id, kept beside its checkpoint.

    A restarted stream reuses both: lines it has already appended do not move the mark,
    and it recognises its own batches.
    """
    store = SegmentTable(wh.spark, f"{checkpoint}/start_mark", _START_SCHEMA)
    if not store.exists():
        store.replace(wh.spark.createDataFrame([(wh.raw_mark(), uuid.uuid4().hex)], _START_SCHEMA))
    return tuple(store.read().first())


def _new_lines(stream: DataFrame, mark: dt.date | None) -> DataFrame:
    return stream.filter(line_date().isNotNull()) if mark is None else watermark_filter(stream, mark)


def append_batch(wh: Warehouse, batch: DataFrame, batch_id: int, stream: str) -> DataFrame:
    """Append one micro-batch to the raw layer once; returns the committed rows."""
    raw = wh.tables["raw_sales"]
    tag = f"{stream}.b{batch_id}"
    path = raw.committed_tagged(tag)
    if path is None:
        stamp = dt.datetime.now(dt.timezone.utc)
        path = raw.append(stamp_rows(batch, load_at=F.lit(stamp).cast("timestamp")), tag=tag)
    return raw.read((path,))


def ingest_stream(wh: Warehouse, export_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append the export to the raw layer as a stream until every file is consumed."""
    mark, stream = stream_start(wh, checkpoint)
    lines = _new_lines(read_export_stream(wh.spark, export_path, files_per_batch), mark)
    query = (
        lines.writeStream.foreachBatch(lambda df, bid: append_batch(wh, df, bid, stream))
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_stream(wh: Warehouse, export_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Per micro-batch: append to the raw layer, then upsert its staged lines into the fact."""
    mark, stream = stream_start(wh, checkpoint)
    lines = _new_lines(read_export_stream(wh.spark, export_path, files_per_batch), mark)

    def merge(df: DataFrame, batch_id: int) -> None:
        committed = append_batch(wh, df, batch_id, stream)
        wh.merge_fact_rows(fact_projection(stage_sales(committed)))

    query = (
        lines.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_sales_stream(spark: SparkSession, export_path: str, checkpoint: str, out: SegmentTable, files_per_batch: int = 1) -> None:
    """Running sales and line count per day over the whole export, late lines included.

    No watermark: a late line still updates its day. The state holds one row per day,
    a size bound set by the calendar. Each micro-batch writes the complete result as a
    new version of `out`.
    """
    staged = stage_sales(read_export_stream(spark, export_path, files_per_batch)).filter(F.col("tgl_referensi").isNotNull())
    daily = staged.groupBy("tgl_referensi").agg(
        F.sum("total").cast(SUM_TYPE).alias("sales"), F.count(F.lit(1)).alias("line_count")
    )
    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(lambda df, bid: out.replace(df))
        .option("checkpointLocation", f"{checkpoint}/stream")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
