"""Exact nearest vectors by inner product with a bit-sliced index.

The index holds blocks of vectors as bitmaps: one for each bit of each component, with a
vector's bit at the vector's position. Scores of a whole block come from adding up such
bitmaps with logical operations, and are bit-sliced themselves. The best rows are then
picked from the most significant slice downward, without looking at single scores.
"""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 1 << 16
#: Each block of vectors travels once to so many queries.
QUERIES_TOGETHER = 1024

#: Quantised components must be smaller, so that their differences fit a long.
LARGEST = 1 << 62

_INDEX = "size int, block long, ids binary, low binary, width binary, slices binary"
_BEST = "query_id long, vec_id long, score long"
_ONES = ~np.uint64(0)


def _bitmap(rows: np.ndarray) -> np.ndarray:
    """Truth values as 64-bit words."""
    padded = np.zeros(-(-len(rows) // 64) * 64, bool)
    padded[: len(rows)] = rows
    return np.packbits(padded, bitorder="little").view(np.uint64)


def slice_bits(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each component's smallest value and bit width, and its bitmaps of what exceeds that value, lowest bit first."""
    low = vectors.min(axis=0)
    width = np.array([int(x).bit_length() for x in vectors.max(axis=0) - low], np.int64)
    slices = [_bitmap((vectors[:, k] - low[k]) >> bit & 1 == 1) for k in range(len(low)) for bit in range(width[k])]
    return low, width, np.array(slices, np.uint64).reshape(len(slices), -(-len(vectors) // 64))


def add_bitmaps(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The bit slices of a sum; columns[w] holds the bitmaps that count 2**w each.

    A full adder turns three bitmaps of one weight into one of that weight and one carry.
    """
    total, weight = [], 0
    while weight < len(columns):
        column = columns[weight]
        if len(column) > 1 and weight + 1 == len(columns):
            columns.append([])
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            column.append(half ^ c)
            half &= c
            a = a & b
            a |= half
            columns[weight + 1].append(a)
        if len(column) == 2:
            a, b = column
            columns[weight + 1].append(a & b)
            column = [a ^ b]
        total.append(column[0] if column else None)
        weight += 1
    return total


class Block:
    """Up to about BLOCK_VECTORS vectors in ascending id order, as bit slices."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, width: np.ndarray, slices: np.ndarray) -> None:
        self.ids, self.low, self.width = ids, low, width
        self._slices, self._first = slices, np.append(0, width.cumsum())
        self._inverse = ~slices
        self._all = _bitmap(np.ones(len(ids), bool))

    def best(self, query: np.ndarray, own_id: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `most` highest inner products, ties to smaller ids; the query's own id is left out.

        Slices and scores may have any number of bits; a score that doesn't fit a long raises OverflowError.
        """
        columns: list[list[np.ndarray]] = [[]]
        constant = sum(map(mul, query.tolist(), self.low.tolist()))
        for k in np.flatnonzero(query):
            factor, width = int(query[k]), int(self.width[k])
            # A negative factor times x is the positive one times x's complement, less a constant.
            slices = self._slices if factor > 0 else self._inverse
            constant -= 0 if factor > 0 else -factor * ((1 << width) - 1)
            factor = abs(factor)
            for shift in range(factor.bit_length()):
                if factor >> shift & 1:
                    while len(columns) < shift + width:
                        columns.append([])
                    for bit in range(width):
                        columns[shift + bit].append(slices[self._first[k] + bit])
        total = add_bitmaps(columns)
        rows = self._pick(total, own_id, most)
        scores = [constant] * len(rows)
        for weight, bits in enumerate(total):
            if bits is not None:
                ones = bits[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
                scores = [score + (one << weight) for score, one in zip(scores, ones.tolist(), strict=True)]
        return self.ids[rows], np.array(scores, np.int64)

    def _pick(self, total: list[np.ndarray], own_id: int, most: int) -> np.ndarray:
        tied, sure = self._all.copy(), np.zeros_like(self._all)
        for row in range(np.searchsorted(self.ids, own_id), np.searchsorted(self.ids, own_id, "right")):
            tied[row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
        for bits in reversed(total):
            if bits is None:
                continue
            high = tied & bits
            count = int(np.bitwise_count(sure | high).sum())
            if count > most:
                tied = high
            else:
                sure |= high
                tied &= ~bits
                if count == most:
                    tied[:] = 0
                    break
        chosen, boundary = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied))
        return np.append(chosen, boundary[: most - len(chosen)])


def quantise(embedding: str, scale: int) -> Column:
    """floor(scale * x) of each component, or null where a component is null or not finite; too large a component ends the job."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    too_large = F.exists(embedding, lambda x: F.abs(x.cast("double") * scale) >= float(LARGEST))
    error = F.raise_error(F.lit(f"vector component times {scale} is 2^62 or more")).cast("array<bigint>")
    return F.when(finite, F.when(too_large, error).otherwise(F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))))


def _indexed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    low, width, slices = slice_bits(np.stack(rows["vector"].to_numpy()).astype(np.int64))
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame([[*key, *(x.tobytes() for x in (ids, low, width, slices))]], columns=["size", "block", "ids", "low", "width", "slices"])


def _searched(most: int):
    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row in index.itertuples():
            ids, low, width = (np.frombuffer(x, np.int64) for x in (row.ids, row.low, row.width))
            slices = np.frombuffer(row.slices, np.uint64).reshape(int(width.sum()), -(-len(ids) // 64))
            block = Block(ids, low, width, slices)
            for query_id, vector in zip(queries["vec_id"], queries["vector"], strict=True):
                best, scores = block.best(np.asarray(vector, np.int64), query_id, most)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": best, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, most: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's `most` highest integer inner products.

    Both tables hold vec_id and embedding; components are quantised to floor(scale * x).
    All vectors of a query's length but those with its own id are candidates, ties go to
    the smaller id, and fewer rows come back if there are fewer candidates. Vectors that
    are null or hold a null or non-finite component take no part, nor do rows without an
    id. Repeated query rows count once, repeated candidates each time. Further columns are
    ignored. The job ends with an error if a best score doesn't fit a long or a quantised
    component reaches 2**62.

    The index is dealt out in blocks by a hash of the id and the queries in groups; every
    group meets every block in a task of its own, so a task's size never grows.
    """

    def usable(table: DataFrame) -> DataFrame:
        ready = table.select("vec_id", quantise("embedding", scale).alias("vector")).filter("vec_id is not null and size(vector) > 0")
        return ready.withColumn("size", F.size("vector"))

    candidates, asked = usable(vectors), usable(queries).distinct()
    blocks = max(1, math.ceil(candidates.count() / BLOCK_VECTORS))
    groups = max(1, math.ceil(asked.count() / QUERIES_TOGETHER))
    index = (
        candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .groupBy("size", "block")
        .applyInPandas(_indexed, _INDEX)
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    key = ["size", "block", "group"]
    best = asked.groupBy(*key).cogroup(index.groupBy(*key)).applyInPandas(_searched(most), _BEST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
