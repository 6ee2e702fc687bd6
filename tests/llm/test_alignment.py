"""Token alignment against whole texts encoded by both libraries."""

from __future__ import annotations

import gc
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from salesmart.llm.alignment import Aligner, align_documents, byte_alphabet


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


def whole_text_groups(text, a, b):
    """Groups of a whole text from where the libraries' tokens end, or none if they change it."""
    from_bytes = byte_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(from_bytes[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends = []
    for parts in (bytes_a, bytes_b):
        at, places = 0, []
        for part in parts:
            at += len(part)
            places.append(at)
        ends.append(places)
    shared = sorted(set(ends[0]) & set(ends[1]))
    groups = [([], []) for _ in shared]
    for side, ids in enumerate((ids_a, ids_b)):
        for token, end in zip(ids, ends[side], strict=True):
            groups[bisect_left(shared, end)][side].append(token)
    return groups


def test_measures_equal_those_of_whole_texts(spark, odd_texts, no_documents, paths):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    # Made up for the test: copies of one text, and rows without an id.
    texts = [*odd_texts, *["the same ships and birds"] * 300, "<s> </s> <unk> <0x41>", "a\t  b \n\n c", "a\x1c b\x85 c　　d"]
    rows = [(k if k % 50 else None, text, 7, "x") for k, text in enumerate(texts)]
    found = align_documents(spark.createDataFrame(rows, "doc_id long, text string, n_a int, digest string").repartition(7), *paths).collect()

    groups = {text: whole_text_groups(text or "", a, b) for text in set(texts)}
    links = {text: Counter((some_a[-1], some_b[-1]) for some_a, some_b in some) for text, some in groups.items()}
    counts: Counter = Counter()
    for text in texts:
        counts.update(links[text])
    best = defaultdict(int)
    for (_, of), n in counts.items():
        best[of] = max(best[of], n)
    expected = []
    for doc_id, text, *_ in rows:
        some, linked = groups[text], links[text]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in some)
        expected.append((
            doc_id, sum(len(x) for x, _ in some), sum(len(y) for _, y in some), len(some), sum(linked.values()),
            sum(n for pair, n in linked.items() if counts[pair] == best[pair[1]]), sum(n * counts[pair] for pair, n in linked.items()),
            sha256(written.encode()).hexdigest() if some else "",
        ))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert sum(not row[1] for row in expected) > 5  # null and empty texts, and some with "▁"
    assert align_documents(no_documents, *paths).count() == 0


def test_known_words_are_bounded_and_results_stay(odd_texts, paths):
    texts = [text or "" for text in odd_texts]
    assert list(Aligner(*paths, known_words=50).words(texts)) == list(Aligner(*paths).words(texts))


def test_a_changed_word_leaves_its_neighbours_and_collection_resumes(paths):
    aligner = Aligner(*paths)
    plain, changed = aligner.words(["good words", "good ▁ words"])
    assert None not in plain
    assert [word is None for word in changed] == [False, True, False]
    assert changed[0] == plain[0] and changed[2] == plain[1]
    assert gc.isenabled()
