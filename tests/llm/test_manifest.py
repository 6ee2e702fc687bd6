"""The manifest against trees built in plain Python, and what its proofs are for."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salesmart.llm.manifest import build_manifest, fold, row_digest, siblings_digest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for each leaf all its siblings' hashes joined level by level."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        for leaf, k in enumerate(at):
            run = runs[k // fanout]
            siblings[leaf] += "".join(run[: k % fanout] + run[k % fanout + 1 :])
        nodes, at = [digest("".join(run)) for run in runs], [k // fanout for k in at]
    return nodes[0], siblings


def test_fields_are_told_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "-")], "a int, b string, c string")
    assert [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()] == [digest("1:12:é-"), digest("1:10:1:-")]


@pytest.mark.parametrize(("fanout", "block_leaves"), [(2, 4), (3, 3), (2, 1), (5, 4096)])
def test_roots_and_proofs_equal_those_of_plain_trees(spark, fanout, block_leaves):
    # One tree has most rows, others one, two or five; some ids are null or repeat.
    sizes = {None: 5, "": 1, "de": 2, "en": 131, "z": 9, "é": 8}
    rows = [(None if k == 3 else k // 2 * 2, tree, digest(f"{tree}{k}"), "kept") for tree, size in sizes.items() for k in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, leaf string, root_of string").repartition(6)
    found = build_manifest(leaves, fanout=fanout, block_leaves=block_leaves)
    found = found.select("*", siblings_digest(F.col("proof")).alias("siblings"), fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    expected, subroots, ways = set(), [], []
    for tree in sizes:
        nodes = [row[2] for row in sorted((r for r in rows if r[1] == tree), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))]
        subroot, siblings = plain_tree(nodes, fanout)
        subroots.append(subroot)
        ways.append(zip(nodes, siblings, strict=True))
    root, upper = plain_tree(subroots, fanout)
    for subroot, way, rest in zip(subroots, ways, upper, strict=True):
        expected |= {(leaf, subroot, root, digest(siblings + rest)) for leaf, siblings in way}
    assert len(found) == len(rows)
    assert {(r.leaf, r.subroot, r.root, r.siblings) for r in found} == expected
    assert {r.folded for r in found} == {root}


def test_altered_rows_fail_and_odd_tables_work(spark):
    table = spark.createDataFrame([(k, f"text {k}") for k in range(40)], "doc_id long, text string")
    leaves = table.select("doc_id", F.lit("all").alias("tree"), row_digest(F.col("text")).alias("leaf"))
    altered = leaves.withColumn("copied", F.when(F.col("doc_id") == 7, row_digest(F.lit("text 8"))).otherwise(F.col("leaf")))
    checked = build_manifest(altered).select("doc_id", (fold(F.col("copied"), F.col("proof")) == F.col("root")).alias("ok"))
    assert [r.doc_id for r in checked.filter("not ok").collect()] == [7]

    one = build_manifest(leaves.limit(1)).first()
    assert one.leaf == one.subroot == one.root and one.proof == []
    same = build_manifest(leaves.limit(1).union(leaves.limit(1)).union(leaves.limit(1))).collect()
    assert len(same) == 3 and len({r.root for r in same}) == 1
    assert build_manifest(leaves.limit(0)).count() == 0
