"""Byte-level BPE by a file of ranks, and the way back.

A word's pieces merge pair by pair: always the pair with the lowest rank, the leftmost of
equals. A segment tree over the word's byte positions holds that minimum at its root, so a
merge costs a few updates of logarithmic depth and a word of a million letters is no
harder per letter than a short one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salesmart.llm.batches import text_slices

#: Where a text is split before its parts are encoded, each on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTERS, _DIGITS, _BLANKS = r"A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"

#: What SPLIT_PATTERN means for texts of LATIN characters, written so that Python's faster `re` can run it.
LATIN_PATTERN = (
    rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{_BLANKS}{_LETTERS}{_DIGITS}]+| ?[{_DIGITS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
)
LATIN = re.compile(r"[\x00-\xff]*")

#: Known words kept by a worker; about 200 bytes each.
KNOWN_WORDS = 300_000

#: Places of all words that are merged side by side.
PLACES_TOGETHER = 1 << 20

#: Leaves of the largest trees that are merged side by side; a long word would keep the others waiting.
LONGEST_TOGETHER = 64

_NOTHING = 1 << 62
_NONE = np.int64(_NOTHING)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequence to rank, which is also its id, from lines of a base64 token and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairMerger:
    """Merges the bytes of words into pieces: short words side by side, long ones alone."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._all = ranks
        self._bytes = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        #: Stands for a place without a piece; it pairs with nothing.
        self._no_piece = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = np.array([*sorted(pairs), _NONE], np.int64)
        self._ranks = np.array([*(pairs[pair] for pair in sorted(pairs)), 0], np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has.

        A word that is a token itself is that token, whatever its pairs would merge to.
        """
        whole = np.fromiter(map(self._all.get, words, repeat(-1)), np.int64, len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # A word's tree has more leaves than the word has bytes, so that its last leaf is always free.
        leaves = 1 << np.frexp(sizes)[1].astype(np.int64)
        leaves[whole >= 0] = 0
        done = [(at := np.flatnonzero(whole >= 0), whole[at], np.ones(len(at), np.int64))]
        for number in np.flatnonzero(leaves > LONGEST_TOGETHER).tolist():
            ids = merge_alone(words[number], self._all)
            done.append((np.array([number]), np.array(ids, np.int64), np.array([len(ids)])))
        for size in np.unique(leaves[(leaves > 0) & (leaves <= LONGEST_TOGETHER)]).tolist():
            numbers = np.flatnonzero(leaves == size)
            for some in np.array_split(numbers, -(-len(numbers) * size // PLACES_TOGETHER)):
                done.append((some, *self._merge([words[k] for k in some.tolist()], size)))
        counts = np.zeros(len(words), np.int64)
        for numbers, _, some in done:
            counts[numbers] = some
        starts, merged = np.cumsum(counts) - counts, np.zeros(counts.sum(), "<u4")
        for numbers, ids, some in done:
            merged[np.repeat(starts[numbers] - np.cumsum(some) + some, some) + np.arange(len(ids))] = ids
        return merged, counts

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, leaves: int) -> np.ndarray:
        """The pair's rank, then its place: the smallest key is the leftmost pair of the lowest rank."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[at] == pair, self._ranks[at] * leaves + place, _NONE)

    def _merge(self, words: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        count, last = len(words), leaves - 1
        sizes = np.fromiter(map(len, words), np.int64, count)
        place = np.arange(leaves)
        pieces = np.full((count, leaves), self._no_piece)
        pieces[place < sizes[:, None]] = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        tree = np.full((count, 2 * leaves), _NONE)
        tree[:, leaves:-1] = self._keys(pieces[:, :-1], pieces[:, 1:], place[:-1], leaves)
        level = leaves
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        following = np.tile(np.minimum(place + 1, last), count)
        before = np.tile(np.where(place, place - 1, last), count)
        pieces, tree = pieces.reshape(-1), tree.reshape(-1)
        rows = np.arange(count)
        while len(rows := rows[tree[rows * (2 * leaves) + 1] < _NONE]):
            base, root = rows * leaves, rows * (2 * leaves)
            lowest = tree[root + 1]
            at, piece = lowest & last, lowest // leaves
            gone = following[base + at]
            end, start = following[base + gone], before[base + at]
            following[base + at] = end
            before[base + end] = at
            pieces[base + at] = piece
            pieces[base + gone] = self._no_piece
            node = np.stack([at, gone, start]) + leaves
            tree[root + node[1]] = _NONE
            tree[root + node[0]] = self._keys(piece, pieces[base + end], at, leaves)
            tree[root + node[2]] = self._keys(pieces[base + start], piece, start, leaves)
            while node[0, 0] > 1:
                tree[root + (node >> 1)] = np.minimum(tree[root + node], tree[root + (node ^ 1)])
                node >>= 1
        pieces = pieces.reshape(count, leaves)
        live = pieces != self._no_piece
        return pieces[live], live.sum(axis=1)


def merge_alone(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word; its time grows with the word's length times the length's logarithm."""
    size = len(word)
    leaves = 1 << size.bit_length()
    following, before = list(range(1, size + 1)), list(range(-1, size - 1))
    tree = [_NOTHING] * (2 * leaves)

    def key(at: int) -> int:
        middle = following[at]
        rank = ranks.get(word[at : following[middle]]) if middle < size else None
        return _NOTHING if rank is None else rank * leaves + at

    def update(at: int, new: int) -> None:
        node = leaves + at
        tree[node] = new
        while node > 1:
            new = min(new, tree[node ^ 1])
            node >>= 1
            if tree[node] == new:
                return
            tree[node] = new

    tree[leaves : leaves + size] = map(key, range(size))
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < _NOTHING:
        at = tree[1] % leaves
        gone = following[at]
        following[at] = end = following[gone]
        if end < size:
            before[end] = at
        update(gone, _NOTHING)
        update(at, key(at))
        if before[at] >= 0:
            update(before[at], key(before[at]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[word[at : following[at]]])
        at = following[at]
    return ids


class BytePairCoder:
    """Encodes whole texts and decodes ids; what it found for a word serves all later texts."""

    def __init__(self, path: str, known_words: int = KNOWN_WORDS) -> None:
        ranks = read_ranks(path)
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"{path} has no rank for the bytes {missing}")
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._merger = PairMerger(ranks)
        self._any, self._latin = regex.compile(SPLIT_PATTERN).findall, re.compile(LATIN_PATTERN).findall
        self._limit = known_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [self._latin(text) if LATIN.fullmatch(text) else self._any(text) for text in texts]
        words = set().union(*split)
        new = words.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
            new = words
        self._learn(list(new))
        known = self._known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        ids, counts = self._merger.merge([word.encode() for word in words])
        ids, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        self._known.update((word, ids[a:b]) for word, a, b in zip(words, [0, *ends], ends, strict=False))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pair_coder(path: str) -> BytePairCoder:
    """The worker process's coder for this file; its known words serve all tasks."""
    return BytePairCoder(path)


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit): each row's whole text under the ranks file at `path`.

    No special tokens are added, and their strings in a text are ordinary text. A null or
    empty text has no ids; repeated rows and rows without an id come back each. Further
    columns are ignored. A file that lacks one of the 256 single bytes raises ValueError.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pair_coder(path)
        for part, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(coder.encode(texts), pa.binary())], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id, ids, decoded (binary): the bytes that each row's ids stand for; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pair_coder(path)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
