"""Quality, benchmark leaks and licences on small made-up texts."""

from __future__ import annotations

import random
import re
import textwrap
from importlib.resources import files

import numpy as np
import pytest

from salesmart.llm import contamination, licences, quality, queries
from salesmart.llm.boosting import fit

ITEM = "Which of the seven rivers named below reaches the northern sea without ever leaving the old kingdom?"


def edit_distance_in(item: str, text: str) -> int:
    """The smallest edit distance of the item to any part of the text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def whole_distance(a: str, b: str) -> int:
    """The edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
        row = new
    return row[-1]


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2))
        distance, end = contamination.closest(item, text)
        assert distance == edit_distance_in(item, text)
        assert min(edit_distance_in(item, text[:k]) for k in range(end + 1)) == distance


def test_leaks_are_found_within_the_edit_budget(spark, odd_documents, no_documents):
    changed = ITEM.replace("seven", "sevan").replace("northern", "Northern").replace(" old", "\nold")
    broken = ITEM.replace("seven", "eleven").replace("northern", "southern").replace("kingdom", "republic")
    texts = [f"Before. {ITEM} After.", changed, broken, ITEM[:50], None, "", (ITEM + " ") * 400]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(5, ITEM), (5, ITEM), (6, None), (7, ""), (8, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_items(documents, items).collect()}
    assert set(found) == {0, 1, 6}
    assert (found[0].item_id, found[0].distance, found[0].start, found[0].end) == (5, 0, 8, 8 + len(ITEM))
    assert found[1].distance == 1
    assert [r.doc_id for r in contamination.drop_contaminated(documents, items).sort("doc_id").collect()] == [2, 3, 4, 5]
    assert contamination.find_items(odd_documents, items).count() == 0
    assert contamination.find_items(no_documents, items).count() == 0
    assert contamination.drop_contaminated(odd_documents, items.limit(0)).count() == odd_documents.count()


def test_the_search_equals_the_table_over_all_parts_of_whole_words(monkeypatch):
    monkeypatch.setattr(contamination, "CHARACTERS_PER_EDIT", 4)
    rng, hits = random.Random(9), 0
    for _ in range(1500):
        item = "".join(rng.choices("ab c", k=rng.randint(2, 14))).strip()
        text = "".join(rng.choices("ab c", k=rng.randint(0, 30)))
        if rng.random() < 0.6:  # made up for the test: the item somewhere in the text, perhaps with a letter changed
            text = text[:9] + rng.choice(["", " "]) + item.replace(rng.choice("abc"), rng.choice("abc"), 1) + rng.choice(["", " "]) + text[9:]
        found = contamination.Finder(((1, item),)).find(text)
        edges = [k for k in range(len(text) + 1) if not 0 < k < len(text) or not (text[k - 1].isalnum() and text[k].isalnum())]
        parts = {(whole_distance(item, text[a:b]), a, b) for a in edges for b in edges if a < b} if any(map(str.isalnum, item)) else set()
        least = min((part[0] for part in parts), default=99)
        if least <= len(item) // 4:
            assert len(found) == 1 and found[0][1] == least and found[0][1:] in parts
            hits += 1
        else:
            assert not found
    assert 200 < hits < 1300


def test_letters_are_changed_alike_wherever_they_stand(spark):
    item = "Ποιος είναι ο μεγαλύτερος ΠΟΤΑΜΟΣ της χώρας;"
    documents = spark.createDataFrame([(1, f"İstanbul. {item}"), (2, item.upper()), (3, "İ")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item), (6, "İstanbul")], "item_id long, text string")
    found = contamination.find_items(documents, items).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in found if r.distance == 0} >= {(1, 5, 10), (1, 6, 0)}


def test_short_items_are_found_in_whole_words(spark):
    texts = ["Tell me: who is\nAda? Now.", "who is Adam", "Somewho is Ada", "awho is ada, who is ada", "?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who is Ada"), (2, "\n"), (3, "?")], "item_id long, text string")
    found = contamination.find_items(documents, items).sort("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, 1, 0, 9, 19), (3, 1, 0, 13, 23)]
    assert [r.doc_id for r in contamination.drop_contaminated(documents, items).sort("doc_id").collect()] == [1, 2, 4]


def test_trees_learn_a_rule_of_two_features():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.3)).astype(float)
    trees = fit(features[:3000], labels[:3000])
    assert ((trees.scores(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
    assert fit(np.zeros((0, 5)), np.zeros(0)).scores(np.ones((2, 5))).tolist() == [0.5, 0.5]
    assert (fit(np.ones((50, 2)), np.ones(50)).scores(np.ones((1, 2))) > 0.9).all()


def test_flat_trees_equal_a_walk_node_by_node():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (500, 4)).astype(float)
    trees = fit(features, (features.sum(axis=1) > 10).astype(float), trees=9, depth=3)
    for row, score in zip(features, trees.scores(features), strict=True):
        total = trees.base
        for feature, above, leaf in zip(trees.feature, trees.above, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > above[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_held_out_documents_are_judged_well(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    scores = queries.quality_scores(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id")
    rows = scores.filter("held_out and quality is not null").collect()
    assert len(rows) > 50
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, None, 1), (7, 1, 0), (7, 1, 0), (None, 1, 0), (14, 0, 0)], "doc_id long, quality int, toxic int")
    trees = quality.train(odd_documents, labels)
    rows = quality.score_documents(odd_documents, trees).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert quality.keep_good(odd_documents, trees).columns == odd_documents.columns
    assert quality.score_documents(no_documents, quality.train(no_documents, labels)).count() == 0


@pytest.fixture(scope="module")
def known(spark):
    return licences.known_licences(spark)


def test_licences_in_any_dress(spark, known, odd_documents, no_documents):
    mit = dict(reversed(licences.KNOWN_LICENCES[:2]))["MIT"]
    dressed = "Copyright © 2031 Somebody\n\n" + mit.upper().replace('"', "''").replace(", ", " ,\t")
    texts = [dressed, "Some prose.\nLicenced to ill.\nlicensed under  CC-BY-NC 4.0", "Some MIT licence talk", None, "", mit[:400]]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(None, mit), (None, None), (0, "Some prose")], "doc_id long, text string")
    rows = [(r.doc_id, r.whole_text, r.licences) for r in licences.scan_licences(documents, known).collect()]
    nothing = [(k, None, []) for k in (0, 2, 3, 4, 5, None)]
    assert sorted(rows, key=repr) == sorted([(0, "MIT", ["MIT"]), (None, "MIT", ["MIT"]), (1, None, ["CC-BY-NC-4.0"]), *nothing], key=repr)
    assert licences.scan_licences(odd_documents, known).count() == odd_documents.count()
    assert licences.scan_licences(no_documents, known).count() == 0


def test_whole_licences_and_their_headers(spark, known):
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in (files("salesmart.llm") / "licence_texts").iterdir()}
    bsd = texts["BSD-3-Clause"].replace("the University", "Acme Inc.").replace("THE REGENTS", "ACME INC.").replace("REGENTS", "ACME INC.")
    copies = {
        **{name.removesuffix("_bullets"): text for name, text in texts.items()},
        "BSD-3-Clause": "Copyright (c) 2031, Acme Inc.\nAll rights reserved.\n\n" + "\n".join(textwrap.wrap(bsd.partition("\n\n")[2], 50)),
        "Apache-2.0": texts["Apache-2.0"].partition("APPENDIX")[0],
    }
    apache = texts["Apache-2.0"].rpartition("[name of copyright owner]")[2]
    gpl = texts["GPL-3.0"].partition("<name of author>")[2].partition("Also add")[0]
    headers = {
        "Apache-2.0": "# Copyright 2031 Acme\n#\n" + textwrap.indent(apache.strip(), "# ", lambda _: True) + "\n\nimport os",
        "GPL-3.0": "\n".join(textwrap.wrap(gpl, 43)),
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License. Ask before you print it.",
    }
    expected = [*((name, name, text) for name, text in copies.items()), *((None, name, text) for name, text in headers.items())]
    documents = spark.createDataFrame([(k, text) for k, (_, _, text) in enumerate(expected)], "doc_id long, text string")
    rows = licences.scan_licences(documents, known).sort("doc_id").collect()
    assert [(r.whole_text, r.licences) for r in rows] == [(whole, [name]) for whole, name, _ in expected]


def test_licences_equal_a_plain_scan(spark):
    """Random texts from parts of two made-up licences, against string comparison of whole texts, lines and sentences."""
    rng = random.Random(6)
    known = [("A", "You may copy this.\nYou may not sell it."), ("B", "do what you like"), ("C", "you may copy this")]
    parts = ["You may copy this", "you may NOT sell it", "Do what you like", "Do what", "Prose, more prose"]
    texts = ["".join(rng.choice(parts) + rng.choice([".\n", ". ", "\n", " "]) for _ in range(rng.randint(0, 4))) for _ in range(300)]

    def plain(text: str) -> str:
        return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())

    wanted = []
    for text in texts:
        whole = min((name for name, licence in known if plain(licence) == plain(text)), default=None)
        units = {plain(unit) for unit in [text, *text.split("\n"), *re.split(r"\.(?=\s|$)", text)]}
        wanted.append((whole, sorted(name for name, licence in known if plain(licence) in units)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.scan_licences(documents, licences.known_licences(spark, known)).sort("doc_id").collect()
    assert [(r.whole_text, r.licences) for r in rows] == wanted
    assert len({name for whole, _ in wanted for name in [whole]}) > 2


def test_licence_on_the_line_of_a_copyright_notice(spark, known):
    texts = ["Prose.\nCopyright 2031 Acme. Licensed under CC BY 4.0.", "Prose.\n(c) 2031 Acme, all rights reserved, released under the MIT License", "All rights reserved."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licences.scan_licences(documents, known).sort("doc_id").collect()
    assert [r.licences for r in rows] == [["CC-BY-4.0"], ["MIT"], []]
