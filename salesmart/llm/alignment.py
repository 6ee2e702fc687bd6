"""Which tokens of two tokenizers cover the same stretches of text.

Wherever tokens of both end at the same byte, a group ends; the two tokens that end there
are linked. How often two tokens are linked over a whole corpus tells which token of one
vocabulary stands for which of the other, for instance to carry embeddings over.

Corpora repeat texts, so each distinct text is aligned once and its links count as often
as the text occurs.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices
from salesmart.sources.tables import scratch_dir

#: Parts that begin with a blank or line feed behind another character; no token of either kind reaches across.
WORDS = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++")

#: Aligned words kept by a worker; about 400 bytes each.
KNOWN_WORDS = 250_000

_ALIGNED = pa.schema(
    [
        ("digest", pa.string()),
        ("copies", pa.int64()),
        ("n_a", pa.int64()),
        ("n_b", pa.int64()),
        ("n_groups", pa.int64()),
        ("groups_sha256", pa.string()),
        ("pairs", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int64())),
    ]
)
_ALIGNED_SQL = "digest string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
_MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it can be seen, else the next free one from 256 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in seen]
    return {chr(byte): byte for byte in seen} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentencepiece model that writes blanks as "▁" (B)."""

    def __init__(self, path_a: str, path_b: str, known_words: int = KNOWN_WORDS) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        self._bytes_a = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items() if alphabet.keys() >= set(token)}
        self._b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = {i: self._b.id_to_piece(i) for i in range(self._b.get_piece_size())}
        if any(re.search(r"[^▁]▁|.\n", piece, re.DOTALL) for piece in pieces.values()):
            raise ValueError(f"{path_b} has pieces that reach across words")
        self._bytes_b = {
            i: bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces.items()
        }
        self._sizes_a, self._sizes_b = (
            np.array([len(known.get(i, b"")) for i in range(max(known) + 1)], np.int64) for known in (self._bytes_a, self._bytes_b)
        )
        self._written = [f"{i}{mark}" for i in range(max(len(self._sizes_a), len(self._sizes_b))) for mark in ",|;"]
        self._blank = self._b.piece_to_id("▁")
        self._limit = known_words
        self._known: dict[str, tuple[str, bytes, int, int] | None] = {}

    def words(self, texts: list[str]) -> Iterator[list[tuple[str, bytes, int, int] | None]]:
        """For each text, with a blank put before it, its words' groups, links, and numbers of tokens; None for a word that a tokenizer changes."""
        split = [WORDS.findall(" " + text) for text in texts]
        words = set().union(*split)
        new = words.difference(self._known)
        if len(self._known) + len(new) > self._limit:
            self._known.clear()
            new = words
        collects = gc.isenabled()
        gc.disable()  # the collector would walk all known words time and again, and they hold no cycles
        try:
            self._learn(list(new))
        finally:
            if collects:
                gc.enable()
        for words in split:
            yield list(map(self._known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        # B puts a blank before what it is given, unless that is empty: a word's own first blank
        # is left out for that, and before a line feed the added blank is a token too many.
        in_b = self._b.encode([word[1:] if word[0] == " " else word for word in words], num_threads=1)
        in_b = [[self._blank] if word == " " else ids if word[0] == " " else ids[1:] for word, ids in zip(words, in_b, strict=True)]
        in_a = [encoded.ids for encoded in self._a.encode_batch_fast(words, add_special_tokens=False)]
        same = self._unchanged(words, in_a, in_b).tolist()
        self._known.update(dict.fromkeys((word for word, ok in zip(words, same, strict=True) if not ok)))
        words, in_a, in_b = (list(compress(rows, same)) for rows in (words, in_a, in_b))
        self._known.update(zip(words, self._aligned(in_a, in_b), strict=True))

    def _unchanged(self, words: list[str], in_a: list[list[int]], in_b: list[list[int]]) -> np.ndarray:
        """Whether the tokens of both have each word's bytes. Words whose tokens have the right length are compared as one long text."""
        same, lengths = np.ones(len(words), bool), np.fromiter(map(len, map(str.encode, words)), np.int64, len(words))
        for ids, sizes in ((in_a, self._sizes_a), (in_b, self._sizes_b)):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            places = np.append(0, np.cumsum(sizes[np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())]))
            same &= np.diff(places[np.cumsum(counts)], prepend=0) == lengths
        for ids, known in ((in_a, self._bytes_a.__getitem__), (in_b, self._bytes_b.__getitem__)):
            if b"".join(map(known, chain.from_iterable(compress(ids, same)))) != "".join(compress(words, same)).encode():
                same &= [fits and b"".join(map(known, word_ids)) == word.encode() for fits, word_ids, word in zip(same.tolist(), ids, words, strict=True)]
        return same

    def _aligned(self, in_a: list[list[int]], in_b: list[list[int]]) -> Iterator[tuple[str, bytes, int, int]]:
        """Groups, links, and numbers of tokens of words given by their ids; all words are aligned as one long text."""
        ids, counts, ends = [], [], []
        for words, sizes in ((in_a, self._sizes_a), (in_b, self._sizes_b)):
            counts.append(np.fromiter(map(len, words), np.int64, len(words)))
            ids.append(np.fromiter(chain.from_iterable(words), np.int64, counts[-1].sum()))
            ends.append(np.cumsum(sizes[ids[-1]]))
        shared = np.intersect1d(*ends, assume_unique=True)
        last_a, last_b = (np.searchsorted(places, shared) for places in ends)
        links = (ids[0][last_a] << 32 | ids[1][last_b]).tobytes()
        # In a group, A's tokens come before B's.
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, places) + side for side, places in enumerate(ends)]), kind="stable")
        marks = np.zeros(len(order), np.int64)
        marks[last_a], marks[len(ids[0]) + last_b] = 1, 2
        written = list(map(self._written.__getitem__, (3 * np.concatenate(ids) + marks)[order].tolist()))
        tokens = np.cumsum(counts[0] + counts[1]).tolist()
        groups = (8 * np.searchsorted(last_a, np.cumsum(counts[0]))).tolist()
        starts = zip([0, *tokens], [0, *groups], strict=True)
        for (token, group), token_end, group_end, n_a, n_b in zip(starts, tokens, groups, *(x.tolist() for x in counts), strict=False):
            yield "".join(written[token:token_end])[:-1], links[group:group_end], n_a, n_b


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker process's aligner for these files; its known words serve all tasks."""
    return Aligner(path_a, path_b)


def align_distinct_texts(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row for each distinct text that both tokenizers give back unchanged, stored in the shared scratch folder.

    digest: SHA-256 of the text. copies: rows that hold it. n_a, n_b: its tokens. n_groups,
    groups_sha256: its groups, written `a1,a2|b1;a3|b2,b3`. pairs, times: each linked pair
    of tokens (A's id << 32 | B's id) and how often this text links it.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(path_a, path_b).words
        for part, texts in text_slices(batches):
            rows = []
            for digest, copies, known in zip(part.column("digest").to_pylist(), part.column("copies").to_pylist(), words(texts), strict=True):
                if None in known:
                    continue
                groups, links, n_a, n_b = zip(*known, strict=True)
                links = np.frombuffer(b"".join(links), np.int64)
                groups = sha256(";".join(groups).encode()).hexdigest()
                rows.append((digest, copies, sum(n_a), sum(n_b), len(links), groups, *np.unique(links, return_counts=True)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), _ALIGNED, strict=True)], schema=_ALIGNED)

    texts = documents.filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    folder = scratch_dir(documents.sparkSession, "aligned-texts")
    texts.select(F.sha2("text", 256).alias("digest"), "copies", "text").mapInArrow(aligned, _ALIGNED_SQL).write.parquet(folder)
    return documents.sparkSession.read.schema(_ALIGNED_SQL).parquet(folder)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """pair, a, b, links, best: how often the corpus links each pair, and whether it links that token of B with none more often.

    One of two linked tokens ends with the other's bytes, so the table has at most as many
    rows as the tokens of both vocabularies have bytes, however large the corpus is.
    """
    pairs = aligned.select("copies", F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair"))
    counted = pairs.agg(F.sum(F.col("times") * F.col("copies")).alias("links")).select(
        "pair", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "links"
    )
    return counted.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def align_documents(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256 of each row.

    n_links: linked token pairs of the whole text; each group has one. n_best: those whose
    pair is among the most frequent of its token of B over the corpus. count_sum: the sum of
    their corpus-wide counts. Null and empty texts, and texts that a tokenizer changes (such
    as those that hold "▁"), have no tokens: zeros and an empty string. Repeated rows count
    and come back each, as do rows without an id. Further columns are ignored.
    """
    aligned = align_distinct_texts(documents, path_a, path_b)
    pairs = linked_pairs(aligned).select("pair", "links", "best").orderBy("pair").toArrow()
    keys, links, best = (pairs.column(name).to_numpy() for name in ("pair", "links", "best"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("pairs").offsets.to_numpy()
            times = batch.column("times").flatten().to_numpy()
            at = np.searchsorted(keys, batch.column("pairs").flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(times * what))[ends - ends[0]]) for what in (1, best[at], links[at])]
            yield pa.RecordBatch.from_arrays([*map(batch.column, whole), *map(pa.array, sums)], [*whole, "n_links", "n_best", "count_sum"])

    whole = ["digest", "groups_sha256", "n_a", "n_b", "n_groups"]
    schema = "digest string, groups_sha256 string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    measures = aligned.select(*whole, "pairs", "times").mapInArrow(measured, schema)
    found = documents.select("doc_id", F.sha2("text", 256).alias("digest")).join(measures, "digest", "left")
    return found.select("doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in _MEASURES), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
