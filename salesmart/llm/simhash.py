"""Near-duplicate documents by SimHash fingerprints within a small Hamming distance.

Fingerprints that differ in at most r of 64 bits agree on at least p - r of any p pieces
they are cut into. So each distinct fingerprint is filed under every choice of p - r
pieces, and only fingerprints filed together are compared. With 8 pieces and 2 bits, 48
bits are equal within a bucket, so no bucket can hold more than 65,536 fingerprints,
whatever the documents are.

The comparison keeps the fingerprints of a block as 64 bit planes, one machine word
holding one bit of 64 fingerprints. Counters that are bit planes too then add up many
distances at once, and a fingerprint is given up when all its distances are too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.operators.components import connected_components

#: Fingerprints compared at a time: planes and counters of a block stay in the processor's cache.
BLOCK = 2048
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = 256 * np.arange(8)


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word.

    A-Z count as lower case, words end at ASCII white space, and a text with fewer words
    than a shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed))
    total = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(2048, np.int64)
    for start in range(0, total, 1 << 16):
        some = np.fromiter(hashes, np.uint64, min(1 << 16, total - start))
        counts += np.bincount((some.view(np.uint8).reshape(-1, 8) + _COLUMNS).ravel(), minlength=2048)
    set_in = counts.reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(2 * set_in.ravel() > total, bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (the 64 bits as a signed long) of every whole text; null counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            bits = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _planes(bits: np.ndarray) -> np.ndarray:
    """64 rows, one per bit; each holds that bit of all fingerprints, 64 to a word."""
    padded = np.zeros(-len(bits) % 64 + len(bits), np.uint64)
    padded[: len(bits)] = bits
    by_bit = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.packbits(np.ascontiguousarray(by_bit), axis=1, bitorder="little").view(np.uint64)


def _close(queries: np.ndarray, others: np.ndarray, distance: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, other) of all pairs within the distance; if both are the same block, each pair once."""
    planes = _planes(others)
    taken = np.arange(planes.shape[1] * 64)
    out = taken[None, :] >= len(others)
    if same:
        out = out | (taken[None, :] <= np.arange(len(queries))[:, None])
    far = np.packbits(np.broadcast_to(out, (len(queries), len(taken))), axis=1, bitorder="little").view(np.uint64)
    rows = np.arange(len(queries))
    counters = np.zeros((distance.bit_length(), *far.shape), np.uint64)
    # Counters start so that they overflow with the first difference beyond the distance.
    for k in range(len(counters)):
        if ((1 << len(counters)) - 1 - distance) >> k & 1:
            counters[k] = ~np.uint64(0)
    for bit in range(64):
        set_here = (queries[rows] >> np.uint64(bit) & np.uint64(1)).astype(bool)
        carry = planes[bit] ^ np.where(set_here, ~np.uint64(0), np.uint64(0))[:, None]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        far |= carry
        if bit % 8 == 7:
            alive = ~(far == ~np.uint64(0)).all(axis=1)
            if not alive.all():
                rows, far, counters = rows[alive], far[alive], counters[:, alive]
                if not len(rows):
                    break
    at, other = np.nonzero(np.unpackbits((~far).view(np.uint8), axis=1, bitorder="little"))
    return rows[at], other


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` positions the smallest one that the links a-b connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def link(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (position, smaller position) that connect all fingerprints within the distance, one per position at most."""
    pairs = [np.zeros((2, 0), np.int64)]
    for i in range(0, len(bits), BLOCK):
        for j in range(i, len(bits), BLOCK):
            a, b = _close(bits[i : i + BLOCK], bits[j : j + BLOCK], distance, i == j)
            if len(a):
                used, positions = np.unique(np.stack([a + i, b + j]), return_inverse=True)
                root = _roots(len(used), *positions.reshape(2, -1))
                pairs.append(np.stack([used, used[root]]))
    a, b = np.concatenate(pairs, axis=1)
    root = _roots(len(bits), a, b)
    linked = np.flatnonzero(root != np.arange(len(bits)))
    return linked, root[linked]


def _linked(distance: int):
    """Batches of (bucket, fingerprint, node), sorted by bucket, to links between nodes."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        held = [empty, empty, empty]

        def compare(bucket: np.ndarray, bits: np.ndarray, node: np.ndarray) -> Iterator[pa.RecordBatch]:
            if not len(bucket):
                return
            again = bucket[1:] == bucket[:-1]
            shared = np.append(again, False) | np.append(False, again)
            bucket, bits, node = bucket[shared], bits[shared].view(np.uint64), node[shared]
            starts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            at = 0
            while at < len(bucket):
                # Small buckets are compared together: a link between two of them is a link too.
                stop = starts[max(np.searchsorted(starts, at + BLOCK, "right") - 1, np.searchsorted(starts, at, "right"))]
                a, b = link(bits[at:stop], distance)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(node[at:stop][a]), pa.array(node[at:stop][b])], ["a", "b"])
                at = stop

        for batch in batches:
            rows = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns, strict=True)]
            last = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
            held = [x[last:] for x in rows]
            yield from compare(*(x[:last] for x in rows))
        yield from compare(*held)

    return links


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2, pieces: int = 8) -> DataFrame:
    """doc_id, fingerprint (long), component_id: the smallest doc_id reachable over links.

    Two documents are linked if their fingerprints differ in at most `distance` bits. One
    row comes back for each input row. Equal fingerprints are compared once, so copies
    cost nothing beyond their own row. Texts without a word (null, empty, blank) have
    fingerprint 0 and are linked like others. Rows without an id belong to the group of
    their fingerprint; the group's id is null if no row of it has an id. Further columns
    are ignored.
    """
    width = -(-64 // pieces)
    masks = [
        sum(((1 << width) - 1) << (width * p) for p in kept) & ((1 << 64) - 1)
        for kept in combinations(range(pieces), pieces - distance)
    ]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    hashed = fingerprints(documents, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    filed = F.transform(
        F.array(*map(F.lit, signed)), lambda mask, i: F.xxhash64(i, F.col("fingerprint").bitwiseAND(mask))
    )
    buckets = (
        distinct.filter(F.col("node").isNotNull())
        .select(F.explode(filed).alias("bucket"), "fingerprint", "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
    )
    links = buckets.mapInArrow(_linked(distance), "a long, b long")
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest id.

    Each row counts by its own text, also if rows share an id. Of rows with equal ids one
    stays, and rows without an id stay only in groups where no row has one.
    """
    # Row numbers may change when rows are computed again, so they are stored with the rows.
    rows = documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words, distance)
    members = rows.select("row", "document.doc_id").join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    copies = rows.select("row").join(first.select("first.row"), "row", "left_anti")
    return rows.join(copies, "row", "left_anti").select("document.*")
