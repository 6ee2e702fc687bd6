"""Documents that contain benchmark items, also with a few characters changed.

An item that occurs with at most k edits, cut into k + 1 pieces, has at least one piece
that occurs unchanged. One automaton finds all pieces of all items in one pass over a
text; around each hit, Myers' bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import text_slices

#: One edit is allowed for this many characters of an item.
CHARACTERS_PER_EDIT = 20

#: Characters of items searched for in one pass; more items take more passes.
BLOCK_CHARACTERS = 2_000_000

Items = tuple[tuple[int, str], ...]


def normalise(text: str) -> str:
    """Lower case, line ends and tabs as blanks, every character in its place and changed alike wherever it stands."""
    lower = text.replace("İ", "i").lower().replace("ς", "σ")
    return lower.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def edits(item: str) -> int:
    """The edits within which an occurrence counts."""
    return len(item) // CHARACTERS_PER_EDIT


def closest(item: str, text: str, anchored: bool = False, ends: Container[int] | None = None) -> tuple[int, int]:
    """The smallest edit distance of the item to a part of the text, and where the first such part ends.

    `anchored`: the part begins where the text does. `ends`: where it may end, if not anywhere.
    """
    full, high = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = defaultdict(int)
    for k, character in enumerate(item):
        places[character] |= 1 << k
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for k, character in enumerate(text):
        equal = places.get(character, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(more & high) - bool(less & high)
        more, less = more << 1 | anchored, less << 1
        up, down = full & (less | ~(vertical | more)), more & vertical & full
        if distance < best and (ends is None or k + 1 in ends):
            best, end = distance, k + 1
    return best, end


def _word_edges(text: str, start: int, stop: int) -> list[int]:
    """The places from `start` to `stop` in the text that no word goes on across."""
    places = range(max(0, start), min(stop, len(text)) + 1)
    return [k for k in places if not 0 < k < len(text) or not (text[k - 1].isalnum() and text[k].isalnum())]


class Finder:
    """Finds occurrences of benchmark items in texts."""

    def __init__(self, items: Items) -> None:
        from ahocorasick import Automaton

        normal = ((number, normalise(text).strip()) for number, text in items)
        self.items = {number: item for number, item in normal if any(map(str.isalnum, item))}
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, item in self.items.items():
            parts = edits(item) + 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                pieces[item[start:stop]].append((number, stop))
        self._pieces = Automaton()
        for piece, owners in pieces.items():
            self._pieces.add_word(piece, owners)
        self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, distance, start, end) of the closest occurrence of each item that the text contains."""
        if not self.items:
            return []
        text, places = normalise(text), defaultdict(set)
        for last, owners in self._pieces.iter(text):
            for number, stop in owners:
                places[number].add(last + 1 - stop)
        found = []
        for number, starts in sorted(places.items()):
            if best := self._best(self.items[number], text, sorted(starts)):
                found.append((number, *best))
        return found

    @staticmethod
    def _best(item: str, text: str, starts: list[int]) -> tuple[int, int, int] | None:
        """(distance, start, end) of the closest part of whole words that begins near one of `starts`."""
        slack, size, best = edits(item), len(item), None
        tried: set[int] = set()
        for about in starts:
            if closest(item, text[max(0, about - slack) : about + size + slack])[0] > slack:
                continue
            for start in _word_edges(text, about - slack, about + slack):
                if start in tried:
                    continue
                tried.add(start)
                ends = {k - start for k in _word_edges(text, start + size - slack, start + size + slack)}
                distance, stop = closest(item, text[start : start + size + slack], anchored=True, ends=ends)
                if stop and distance <= slack and (best is None or distance < best[0]):
                    best = distance, start, start + stop
                    if not distance:
                        return best
        return best


@lru_cache(maxsize=1)
def _finder(items: Items) -> Finder:
    """The worker process's finder for these items; it serves all tasks of a pass."""
    return Finder(items)


def _blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about BLOCK_CHARACTERS, each small enough to send to all tasks."""
    usable = items.filter("text is not null").select("item_id", "text").distinct()
    block, held = [], 0
    for row in usable.orderBy("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        held += len(row.text)
        if held >= BLOCK_CHARACTERS:
            yield tuple(block)
            block, held = [], 0
    if block:
        yield tuple(block)


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, distance, start, end: the closest occurrence of each item in each whole text.

    Positions count characters of the text; letter case and kinds of white space make no
    difference. An item counts as contained if one edit for each 20 of its characters (none
    for a shorter one) turns it into a part of the text that begins and ends with whole
    words. Null items and items without a letter or digit are never found, null and empty
    texts contain none, and repeated rows are reported each. Further columns are ignored.
    The documents are read once for each 2,000,000 characters of items.
    """
    schema = "doc_id long, item_id long, distance int, start int, end int"
    names = ["doc_id", "item_id", "distance", "start", "end"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def search(block: Items):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = _finder(tuple((k, text) for k, (_, text) in enumerate(block)))
            for part, texts in text_slices(batches):
                rows = [
                    (doc_id, block[k][0], *where)
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True)
                    for k, *where in finder.find(text)
                ]
                if rows:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names)

        return found

    result = documents.sparkSession.createDataFrame([], schema)
    for block in _blocks(items):
        result = result.unionByName(documents.select("doc_id", "text").mapInArrow(search(block), schema))
    return result


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item, with all their columns; see `find_items`."""

    def clean(block: Items):
        @F.pandas_udf("boolean")
        def contains_none(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = _finder(tuple((k, text) for k, (_, text) in enumerate(block)))
            for some in texts:
                yield pd.Series([not finder.find(text) for text in some.fillna("")], dtype=bool)

        return contains_none

    for block in _blocks(items):
        documents = documents.filter(clean(block)("text"))
    return documents
