"""Token counts, token files and packing against the tokenizer libraries on whole texts."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from salesmart.llm.packing import SumOfSquares, pack_documents
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from salesmart.llm.tokens import PieceCounter, WordEncoder
from salesmart.sources.tables import scratch_dir


@pytest.fixture(scope="module")
def word_path(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def whole_ids(odd_documents, word_path):
    """doc_id to the library's ids of the whole text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_path)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in odd_documents.collect()}


def test_known_words_are_bounded_and_results_stay(word_path, odd_texts, tokenizer_dir):
    texts = [text or "" for text in odd_texts]
    assert WordEncoder(word_path, known_words=50).encode(texts) == WordEncoder(word_path).encode(texts)
    pieces = f"{tokenizer_dir}/piece_bpe_32k.model"
    assert PieceCounter(pieces, known_words=50).count(texts) == PieceCounter(pieces).count(texts)


def test_apostrophes_are_cut_as_the_library_cuts_them(word_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(word_path)
    texts = ["They'LL say 'tis the cat's, don't they've?", "'s're 'd'm 'mine' x''s 7's é's", "''t 'r 've' rock'n'roll"]
    expected = [np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert WordEncoder(word_path).encode(texts) == expected


def test_counts_equal_the_librarys(odd_documents, no_documents, tokenizer_dir):
    import sentencepiece

    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {(r.doc_id, len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in odd_documents.collect()}
    assert {tuple(r) for r in count_tokens(odd_documents, path).collect()} == expected
    assert count_tokens(no_documents, path).count() == 0


def test_planes_give_the_ids_back():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0), np.zeros(5), rng.integers(0, 49408, 200_000), np.array([2**32 - 1, 0])):
        ids = ids.astype("<u4")
        assert np.array_equal(from_planes(to_planes(ids)), ids)


def test_files_hold_all_ids_in_order(spark, odd_documents, no_documents, word_path, whole_ids):
    folder = scratch_dir(spark, "files")
    write_token_files(odd_documents, word_path, 2, folder)
    rows = sorted(read_token_files(spark, folder).collect())
    assert [r.doc_id for r in rows] == sorted(whole_ids)
    start = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (start, len(ids), [*whole_ids[row.doc_id], 2])
        start += len(ids)
    empty = scratch_dir(spark, "no-files")
    write_token_files(no_documents, word_path, 2, empty)
    assert read_token_files(spark, empty).count() == 0


def test_packed_sequences_hold_each_id_once(odd_documents, no_documents, word_path, whole_ids):
    rows = pack_documents(odd_documents, word_path, end_id=1, window=256, packer_documents=100).collect()
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start not in pieces[r.doc_id] and r.offset not in sequences[r.sequence_id]
        pieces[r.doc_id][r.start] = r.ids
        sequences[r.sequence_id][r.offset] = r.length
        assert r.doc_tokens == len(whole_ids[r.doc_id]) + 1
    for doc_id, ids in whole_ids.items():
        together = b"".join(ids for _, ids in sorted(pieces[doc_id].items()))
        assert zlib.crc32(together) == zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
    padded = [number >> 40 for number, lengths in sequences.items() if sum(lengths.values()) < 256]
    assert len(padded) == len(set(padded))  # one for each packing task at most
    for lengths in sequences.values():
        filled = 0
        for offset, length in sorted(lengths.items()):
            assert offset == filled
            filled += length
        assert filled <= 256
    assert pack_documents(no_documents, word_path, end_id=1).count() == 0


def test_sum_of_squares_rule_against_its_definition():
    rng, packer = np.random.default_rng(5), SumOfSquares(12)
    fills: dict[int, int] = {}
    for length in rng.integers(1, 13, 400).tolist():
        levels = packer.levels.astype(int).copy()

        def after(fill):
            new = levels.copy()
            new[fill] -= fill > 0
            new[fill + length] += fill + length < 12
            return (new**2).sum()

        choices = [fill for fill in range(13 - length) if fill == 0 or levels[fill]]
        window, fill = packer.place(length)
        assert fills.get(window, 0) == fill and after(fill) == min(map(after, choices))
        fills[window] = fill + length
    assert sum(12 - fill for fill in fills.values()) < 0.05 * 12 * len(fills)
