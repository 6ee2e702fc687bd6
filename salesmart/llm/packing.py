"""Pack documents into training sequences of a fixed length with little padding."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from salesmart.llm.batches import text_slices
from salesmart.llm.tokens import word_encoder

#: Documents that one task packs: enough that its last, partly filled sequence hardly counts.
PACKER_DOCUMENTS = 10_000

#: Pieces placed at a time; up to 8 MB of ids with windows of 2048.
PIECES_TOGETHER = 1_000


class SumOfSquares:
    """Online packing into windows by the sum-of-squares rule.

    `levels[h]` counts the open windows filled up to h. A piece goes to the level, or to a
    new window, after which the sum of the squared counts is smallest; that keeps windows
    of every fill at hand, so that later pieces close them exactly. Ties go to the fullest.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self.windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """The window number and the offset in it for a piece of 1 to `window` tokens."""
        fill = self._best(length)
        if fill:
            self.levels[fill] -= 1
            number = self._open[fill].pop()
        else:
            number, self.windows = self.windows, self.windows + 1
        if fill + length < self.window:
            self.levels[fill + length] += 1
            self._open[fill + length].append(number)
        return number, fill

    @property
    def unfinished(self) -> np.ndarray:
        """The numbers of the windows that are still open."""
        return np.array([number for level in self._open.values() for number in level], np.int64)

    def _best(self, length: int) -> int:
        if length == self.window:
            return 0
        now, then = self.levels[: self.window - length + 1], self.levels[length:]
        # Half of what the sum of squares grows by when one window moves between the levels.
        growth = then - now + 1.0
        growth[0] = then[0] + 0.5
        growth[-1] = 0.5 - now[-1]
        growth[1:][now[1:] == 0] = np.inf
        return len(growth) - 1 - int(np.argmin(growth[::-1]))


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """doc_id, start, length, doc_tokens, ids: each document's ids, cut only every `window` ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for part, texts in text_slices(batches):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, total, piece))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(pieces, _PIECES)


def refill(pieces: pa.Table, window: int, first: int) -> pa.Table:
    """Cut pieces of unfinished windows anew so that all windows but the last are full; these are numbered from `first`."""
    rows, end = [], 0
    for piece in pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
        done = 0
        while done < piece["length"]:
            length = min(piece["length"] - done, window - end % window)
            part = {"start": piece["start"] + done, "length": length, "ids": piece["ids"][4 * done : 4 * (done + length)]}
            rows.append(piece | part | {"sequence_id": first + end // window, "offset": end % window})
            done, end = done + length, end + length
    return pa.Table.from_pylist(rows, pieces.schema)


_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    packer_documents: int = PACKER_DOCUMENTS,
) -> DataFrame:
    """Where each piece of each document lies: doc_id, start, length, doc_tokens, ids, sequence_id, offset.

    Every document is encoded whole and closed with `end_id`. A document longer than a
    window fills whole windows first; its rest is packed with the others'. The pieces are
    dealt to tasks of about `packer_documents` documents, each of which packs its own
    sequences, so sequence ids are unique but not gapless. Within a sequence the offsets
    are gapless from 0; what is left at its end is padding. When a task has no more pieces,
    those in unfinished sequences are cut to fill each other's gaps, so only the last
    sequence of a task has padding.

    A null or empty text is the end id alone. Repeated rows are packed each time they
    occur, rows without an id too. An empty table gives no pieces. Further columns are
    ignored.
    """
    packers = max(1, math.ceil(documents.count() / packer_documents))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquares(window), TaskContext.get().partitionId() << 40
        waiting = []  # pieces in unfinished windows, one of each document at most
        for batch in (b.slice(at, PIECES_TOGETHER) for b in batches for at in range(0, b.num_rows, PIECES_TOGETHER)):
            places = [packer.place(length) for length in batch.column("length").to_pylist()]
            numbers, offsets = np.array(places, np.int64).reshape(-1, 2).T
            columns = [*batch.columns, pa.array(numbers + first), pa.array(np.ascontiguousarray(offsets))]
            placed = pa.Table.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])
            placed = pa.concat_tables([*waiting, placed])
            waits = pc.is_in(placed["sequence_id"], pa.array(packer.unfinished + first))
            waiting = [placed.filter(waits)]
            yield from placed.filter(pc.invert(waits)).to_batches()
        for rest in waiting:
            yield from refill(rest, window, first + packer.windows).to_batches()

    # Sorted, a task that runs again places the same pieces in the same sequences.
    dealt = token_pieces(documents, tokenizer_path, end_id, window).repartition(packers, "doc_id", "start")
    return dealt.sortWithinPartitions("doc_id", "start").mapInArrow(packed, f"{_PIECES}, sequence_id long, offset long")
