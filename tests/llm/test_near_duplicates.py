"""SimHash groups and fingerprints against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from salesmart.llm import simhash


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(bits: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable, by comparing all pairs."""
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_of_odd_texts(odd_documents, no_documents):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = simhash.near_duplicates(odd_documents).collect()
    bits = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert bits == {k: plain_fingerprint(text) for k, text in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == groups_of(bits, 2)
    assert simhash.near_duplicates(no_documents).count() == 0
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == set(groups_of(bits, 2).values())


def near_fingerprints(count: int, seed: int) -> np.ndarray:
    """Fingerprints in chains and clusters: each differs in 1 to 4 bits from an earlier one, or is new."""
    rng, bits = random.Random(seed), [0]
    while len(bits) < count:
        new = rng.choice(bits[-40:]) if rng.random() < 0.8 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            new ^= 1 << bit
        bits.append(new)
    return np.array(bits, np.uint64)


def test_links_connect_exactly_what_is_close(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 64)
    for distance in (0, 1, 2, 3):
        bits = near_fingerprints(300, distance)
        a, b = simhash.link(bits, distance)
        root = simhash._roots(len(bits), a, b)
        assert dict(enumerate(root.tolist())) == groups_of(dict(enumerate(bits.tolist())), distance)
        assert len(a) == len(set(a.tolist()))


def test_buckets_lose_no_link(spark, monkeypatch):
    """Near fingerprints meet in some bucket, in whatever batches and partitions the buckets arrive."""
    bits = near_fingerprints(400, 9)
    rows = spark.createDataFrame([(k, int(x)) for k, x in enumerate(bits.view(np.int64))], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, words: documents)
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()}
    assert found == groups_of(dict(enumerate(bits.tolist())), 2)


@pytest.mark.parametrize("rows", [1, 2, 3])
def test_a_bucket_may_span_several_batches(rows):
    buckets = np.repeat([3, 5, 8], [7, 1, 6])
    bits = np.arange(14) % 2
    table = pa.table({"bucket": buckets, "fingerprint": bits, "node": np.arange(14)})
    links = pa.Table.from_batches(simhash._linked(1)(iter(table.to_batches(max_chunksize=rows)))).to_pydict()
    found = set(zip(links["a"], links["b"], strict=True))
    assert {a for a, _ in found} == {*range(1, 7), *range(9, 14)}
    assert all(b < a for a, b in found)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    first, second, third = "old ships cross the deep water", "small birds sing under a quiet sky", "many bright fish"
    rows = [(1, first), (1, first), (2, first), (2, second), (None, second), (None, third), (None, third)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in simhash.drop_near_duplicates(documents).collect()]
    assert sorted(kept, key=str) == [(1, first), (2, second), (None, third)]
