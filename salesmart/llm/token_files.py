"""Token ids of a corpus in compressed files, and the way back.

A file set is a folder of Parquet files whose rows are chunks: whole documents in
ascending doc_id order, about a quarter of a million ids together. A chunk's ids are cut
into blocks of a fixed size, each block is transposed into byte planes (all lowest bytes,
then all second bytes, ...), planes of zeros at the top are left out, and each plane is
compressed with zstandard: bytes of one significance resemble each other far more than
neighbouring bytes of an id. The other columns of a row index the chunk: its shard, its
place in the shard, and each document's id and length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.llm.tokens import word_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18

CHUNK_SCHEMA = (
    "shard int, start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<array<binary>>"
)
_ARROW_CHUNK = pa.schema(
    [
        ("shard", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("planes", pa.list_(pa.list_(pa.binary()))),
    ]
)


def to_planes(ids: np.ndarray) -> list[list[bytes]]:
    """The compressed byte planes of each block of ids, lowest byte first."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    blocks = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4", copy=False)
        used = max(1, (int(block.max()).bit_length() + 7) // 8)
        blocks.append([squeeze(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T[:used]])
    return blocks


def from_planes(blocks: list[list[bytes]]) -> np.ndarray:
    """The ids that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = []
    for planes in blocks:
        columns = [np.frombuffer(expand(plane), np.uint8) for plane in planes]
        block = np.zeros((len(columns[0]), 4), np.uint8)
        block[:, : len(columns)] = np.stack(columns, axis=1)
        parts.append(block.reshape(-1).view("<u4"))
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> None:
    """Encode every whole text, append `end_id` to each, and write the file set to a new `folder`.

    Documents are sorted by range across tasks and within them, so files and rows follow
    the doc_id order. Spark's committer publishes finished tasks only, so a lost executor
    leaves no partial file. A null text counts as empty and holds the end id alone.
    Repeated rows are written each time they occur; null ids come first. An empty table
    gives an empty file set. Further columns are ignored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        texts_ids: list[bytes] = []
        held = 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts_ids), "<u4")
            row = {
                "shard": shard,
                "start": start,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in texts_ids],
                "planes": to_planes(ids),
            }
            return pa.RecordBatch.from_pylist([row], _ARROW_CHUNK)

        for part, texts in text_slices(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                texts_ids.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= CHUNK_IDS:
                    yield chunk()
                    start, held, doc_ids, texts_ids = start + held, 0, [], []
        if doc_ids:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids (little-endian unsigned 32-bit)."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(folder)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = from_planes(chunk["planes"]).tobytes()
                lengths = np.array(chunk["lengths"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ends), chunk["shard"], np.int32)),
                        pa.array(chunk["doc_ids"], pa.int64()),
                        pa.array(starts + chunk["start"]),
                        pa.array(lengths),
                        pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["shard", "doc_id", "in_shard", "n_tokens", "ids"],
                )

    rows = chunks.mapInArrow(documents, "shard int, doc_id long, in_shard long, n_tokens long, ids binary")
    # One row for each file that was written, which bounds both the window and the broadcast.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("in_shard")).alias("start"), "n_tokens", "ids"
    )
