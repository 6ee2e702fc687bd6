"""Vector search, URL rules and shards against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import vector_search
from salesmart.llm.shards import assign_shards
from salesmart.llm.url_rules import judge_urls


def plain_search(vectors: list[tuple], queries: set[int], most: int) -> set[tuple]:
    usable = {k: [math.floor(64 * x) for x in v] for k, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for query in queries & usable.keys():
        scores = [(-sum(a * b for a, b in zip(usable[query], v)), k) for k, v in usable.items() if k != query and len(v) == len(usable[query])]
        found |= {(query, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("block", [1 << 16, 70])
def test_nearest_vectors_with_ties_and_odd_rows(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(4)
    vectors = [(k, [float(np.float32(x)) for x in rng.normal(0, 0.2, 6)]) for k in range(300)]
    vectors += [(k, [0.5, -0.5, 0.25, 0.0, 0.0, 1.5]) for k in range(300, 360)]
    vectors += [(400, None), (420, [None, 1.0]), (440, [float("nan")] * 6), (460, [float("inf")] * 6), (480, []), (500, [1.0, 2.0]), (520, [0.0] * 6)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), most=7)
    assert {tuple(r) for r in found.collect()} == plain_search(vectors, set(range(0, 600, 20)), 7)
    assert vector_search.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_large_vectors_take_part_and_overflow_is_an_error(spark):
    vectors = [(0, [1.0, 1.0]), (1, [2e6, 1.0]), (2, [3.0, 1.0]), (20, [-(2.0**50), 0.5]), (21, [2.0**40, 2.0**45])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.filter("vec_id = 0"), most=3)
    assert {tuple(r) for r in found.collect()} == plain_search(vectors, {0}, 3)
    with pytest.raises(Exception, match="too large|overflow|too big"):
        vector_search.nearest_vectors(table, table.filter("vec_id = 20"), most=5).collect()
    with pytest.raises(Exception, match="2\\^62 or more"):
        vector_search.nearest_vectors(spark.createDataFrame([(1, [1e300])], table.schema), table, most=5).collect()


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("a.b.org", "/fr/x", "block")]


def plain_verdict(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules(spark):
    rng = random.Random(8)
    hosts = ["example.net", "A.Example.NET", "net", "xnet", "example.com", "m.example.com", "b.org", "z.a.b.org", "", "É.org", "net:80"]
    urls = [f"http://{rng.choice(hosts)}{''.join(rng.choices(['/', 'en', 'de', 'fr', 'x', '?', '#', '://'], k=rng.randint(0, 7)))}" for _ in range(400)]
    urls += [None, "", "no url", "://", "://net/", "http://example.net/" + "a/" * 5000, "http://" + "a." * 3000 + "net/", "http://x\ny.net/\n/"]
    pages = spark.createDataFrame([(k, url, "x") for k, url in enumerate(urls)] + [(None, "http://net/", "x")] * 2, "page_id long, url string, rule string")
    rules = spark.createDataFrame([*RULES, RULES[0], (None, "/", "block"), ("", "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    rows = judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows if r.page_id is not None} == {k: plain_verdict(url) for k, url in enumerate(urls)}
    assert len(rows) == len(urls) + 2
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_shards_are_even_gapless_and_stable(spark, odd_documents, no_documents):
    documents = spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) as text", "0 as slot")
    homes = {}
    for shards in (16, 17):
        rows = assign_shards(documents, shards).collect()
        homes[shards] = {r.doc_id: r.shard for r in rows}
        assert len(rows) == len(homes[shards]) == 20_000
        counts = Counter(r.shard for r in rows)
        assert len(counts) == shards and max(counts.values()) - min(counts.values()) <= 1
        assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)}
    moved = sum(homes[16][k] != homes[17][k] for k in homes[16])
    assert moved < 0.25 * 20_000
    odd = odd_documents.unionByName(spark.createDataFrame([(None, None)] * 40, "doc_id long, text string"), allowMissingColumns=True)
    counts = Counter(r.shard for r in assign_shards(odd, 16).collect())
    assert sum(counts.values()) == odd.count() and max(counts.values()) - min(counts.values()) <= 1
    assert [(r["size"], r.text_crc32) for r in assign_shards(spark.createDataFrame([(1, None)], "doc_id long, text string"), 3).collect()] == [(1, 0)]
    assert assign_shards(no_documents).count() == 0
