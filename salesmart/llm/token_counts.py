"""Token counts of documents, without their token ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.batches import text_slices
from salesmart.llm.tokens import piece_counter


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens of every whole text, one row for each input row.

    Each task splits its texts into words, asks the sentencepiece model once for each
    distinct word and sums counts times frequencies per document. Nothing is shuffled.

    A null or empty text has no bytes and no tokens. Repeated rows and null ids are
    counted like any other row; further columns are ignored. `model_path` must be readable
    on every executor.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for part, texts in text_slices(batches):
            n_bytes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            counts = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_bytes, counts], ["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
