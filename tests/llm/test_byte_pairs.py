"""Byte-level encoding against the tiktoken library and a plain merge, and the way back."""

from __future__ import annotations

import random

import numpy as np
import pytest

from salesmart.llm.byte_pairs import LATIN, SPLIT_PATTERN, BytePairCoder, PairMerger, decode_ids, encode_texts, merge_alone, read_ranks


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def library(path):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def plain_merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    pieces = [word[k : k + 1] for k in range(len(word))]
    while pairs := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(pieces, pieces[1:], strict=False)) if a + b in ranks]:
        k = min(pairs)[1]
        pieces[k : k + 2] = [pieces[k] + pieces[k + 1]]
    return [ranks[piece] for piece in pieces]


def test_merges_follow_the_lowest_rank_then_the_leftmost_pair():
    rng = random.Random(4)
    for _ in range(20):
        tokens = {bytes([byte]) for byte in range(256)} | {bytes(rng.choices(b"abc", k=rng.randint(2, 6))) for _ in range(40)}
        ranks = dict(zip(rng.sample(sorted(tokens), len(tokens)), range(len(tokens)), strict=True))
        words = [bytes(rng.choices(b"abcd", k=rng.randint(1, 90))) for _ in range(60)]
        ids, counts = PairMerger(ranks).merge(words)
        cuts = np.cumsum(counts)[:-1]
        for word, found in zip(words, np.split(ids, cuts), strict=True):
            assert merge_alone(word, ranks) == plain_merge(word, ranks)
            assert found.tolist() == ([ranks[word]] if word in ranks else plain_merge(word, ranks))


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, odd_documents, no_documents, path, library):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    encoded = encode_texts(odd_documents, path)
    rows = decode_ids(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert row.decoded == texts[row.doc_id].encode()
    assert decode_ids(encode_texts(no_documents, path), path).count() == 0
    assert decode_ids(spark.createDataFrame([(None, None)], "doc_id long, ids binary"), path).first().decoded is None


def test_every_character_is_split_as_the_library_does(path, library):
    coder = BytePairCoder(path, known_words=1000)
    texts = [f"a{chr(c)}  b{chr(c)}1!" for c in [*range(0x3400), *range(0xA000, 0xB000), *range(0x1F000, 0x1F700)]]
    assert sum(LATIN.fullmatch(text) is not None for text in texts) == 256
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text


def test_a_word_of_a_hundred_thousand_letters(path, library):
    word = "abcab" * 20_000
    assert np.frombuffer(BytePairCoder(path).encode([word])[0], "<u4").tolist() == library.encode_ordinary(word)


def test_ranks_must_cover_all_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 1\n")
    with pytest.raises(ValueError, match="no rank"):
        BytePairCoder(str(tmp_path / "ranks"))
