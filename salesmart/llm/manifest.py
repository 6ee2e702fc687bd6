"""A Merkle manifest of a table: one hash for all rows, and a proof for each.

Rows are the leaves of one tree for each value of a column, and the roots of those trees
the leaves of a last one. Whoever holds the root can check a single row with its proof.

Leaves are numbered in order and dealt out in blocks of equal size, each a complete
subtree. Blocks learn what lies above them by a butterfly exchange: in each round, groups
of as many blocks as a node has children swap their subtrees' roots, and every block
hashes the parent for itself. After the last round each has its whole upper proof, with no
way back down.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.sources.tables import scratch_dir

#: Leaves of a block at most; a block is the largest complete subtree within that.
BLOCK_LEAVES = 4096

_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in lower-case hex of the values one after another: "-" for null, else the value's length in UTF-8 bytes, ":" and the value."""
    written = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in written)), 256)


def climb(nodes: list[str], fanout: int, levels: int | None = None) -> tuple[list[list[tuple[str, str]]], list[str]]:
    """What stands left and right of each node among its parent's children, level by level, and the nodes above.

    Goes up `levels`, or until one node remains.
    """
    steps = []
    while len(steps) < levels if levels is not None else len(nodes) > 1:
        runs = [nodes[k : k + fanout] for k in range(0, len(nodes), fanout)]
        steps.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return steps, nodes


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof; any other leaf or proof leads elsewhere."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all hashes in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(leaves: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The leaves with their place in their tree (from 0) and the tree's number of leaves, by a sort over all tasks."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = ordered.withColumn("_at", F.monotonically_increasing_id()).checkpoint().withColumn("_task", F.shiftright("_at", 33))
    # One row for each task, and one more for each tree that begins in a task's midst.
    runs = ordered.groupBy(F.col("tree").alias("_tree"), F.col("_task").alias("_in")).agg(F.min("_at").alias("_first"), F.count("*").alias("_leaves"))
    tree = Window.partitionBy("_tree").orderBy("_in")
    runs = runs.withColumn("_before", F.sum("_leaves").over(tree) - F.col("_leaves")).withColumn(
        "size", F.sum("_leaves").over(tree.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    placed = ordered.join(runs, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("_task") == F.col("_in")))
    return placed.select(*leaves.columns, (F.col("_before") + F.col("_at") - F.col("_first")).alias("place"), "size")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """tree, block, root, proof: each block's way up to its tree's root.

    `blocks` holds tree, block (from 0), width (the tree's number of blocks) and node.
    """
    widest = blocks.agg(F.max("width")).first()[0] or 0
    spans = [1]
    while spans[-1] < widest:
        spans.append(spans[-1] * fanout)
    # Up to the next full power of blocks, the last one stands in for those that do not exist; they have no node.
    full = F.element_at(F.filter(F.lit(spans), lambda span: span >= F.col("width")), 1)
    places = F.when(F.col("block") + 1 < F.col("width"), F.array("block")).otherwise(F.sequence("block", full - 1))
    blocks = blocks.select("tree", "block", "width", F.explode(places).alias("at"), "node", F.array().cast(_PROOF).alias("proof"))
    blocks = blocks.withColumn("node", F.when(F.col("at") == F.col("block"), F.col("node")))
    for span in spans[:-1]:
        group = Window.partitionBy("tree", F.col("at") % span, F.expr(f"at div {span * fanout}")).orderBy("at")
        group = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        digit = F.expr(f"cast(at div {span} % {fanout} as int)")
        left, right = F.slice("nodes", F.lit(1), digit), F.slice("nodes", digit + 2, F.lit(fanout))
        step = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        parent = F.when(F.size("nodes") > 0, F.sha2(F.array_join("nodes", ""), 256))
        grows = F.col("width") > span
        blocks = blocks.withColumn("nodes", F.collect_list("node").over(group)).select(
            *("tree", "block", "width", "at"),
            F.when(grows, parent).otherwise(F.col("node")).alias("node"),
            F.when(grows, F.array_append("proof", step)).otherwise(F.col("proof")).alias("proof"),
        )
    return blocks.filter(F.col("at") == F.col("block")).select("tree", "block", F.col("node").alias("root"), "proof")


class _Forest:
    """Leaves in numbered blocks, and what is above each block."""

    def __init__(self, leaves: DataFrame, order: tuple[str, ...], fanout: int, block_leaves: int) -> None:
        self.fanout, self.levels = fanout, 0
        while fanout ** (self.levels + 1) <= block_leaves:
            self.levels += 1
        leaves_each = fanout**self.levels
        numbered = _numbered(leaves, order)
        self.leaves = numbered.withColumn("block", F.expr(f"place div {leaves_each}")).withColumn("width", F.expr(f"(size - 1) div {leaves_each} + 1"))
        levels = self.levels

        def node(key: tuple, rows: pa.Table) -> pa.Table:
            rows, width = rows.sort_by("place"), rows.column("width")[0].as_py()
            top = climb(rows.column("leaf").to_pylist(), fanout, levels if width > 1 else None)[1]
            return pa.table([pa.array([x.as_py()], x.type) for x in key] + [[width], top], names=["tree", "block", "width", "node"])

        blocks = self.leaves.select("tree", "block", "place", "width", "leaf").groupBy("tree", "block")
        self.above = _exchange(blocks.applyInArrow(node, "tree string, block long, width long, node string").checkpoint(), fanout)

    def proved(self, above: DataFrame) -> DataFrame:
        """The leaves with the root that `above` gives for their block, its other columns, and their whole proof."""
        kept = [field for field in self.leaves.schema if field.name not in ("place", "size", "block", "width")]
        added = [field for field in above.schema if field.name not in ("tree", "block", "proof")]
        schema = T.StructType([*kept, *added, T.StructField("proof", T._parse_datatype_string(_PROOF))])
        fanout, levels = self.fanout, self.levels

        def prove(rows: pa.Table, up: pa.Table) -> pa.Table:
            rows = rows.sort_by("place")
            steps = climb(rows.column("leaf").to_pylist(), fanout, levels if rows.column("width")[0].as_py() > 1 else None)[0]
            upper = [(step["left"], step["right"]) for step in up.column("proof")[0].as_py()]
            # Row k's step on level i is that of the node above it there; the steps above the block are the same for all.
            starts = np.cumsum([0, *map(len, steps)])
            own = [starts[i] + np.arange(len(rows)) // fanout**i for i in range(len(steps))]
            shared = [np.full(len(rows), starts[-1] + k) for k in range(len(upper))]
            index = np.array([*own, *shared], np.int64).reshape(-1, len(rows)).T.reshape(-1)
            every = [step for level in steps for step in level] + upper
            sides = [pa.array([step[k] for step in every], pa.string()).take(pa.array(index)) for k in range(2)]
            ends = pa.array(np.arange(len(rows) + 1) * (len(steps) + len(upper)), pa.int32())
            proof = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(sides, ["left", "right"]))
            same = [pa.array([up.column(field.name)[0].as_py()] * len(rows), pa.string()) for field in added]
            return pa.table([*(rows.column(field.name) for field in kept), *same, proof], names=schema.names)

        return self.leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(prove, schema)


def build_manifest(leaves: DataFrame, order: tuple[str, ...] = ("doc_id",), fanout: int = 2, block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """The leaves with subroot, root and proof.

    `leaves` holds tree (a string), leaf (a hash in hex, see `row_digest`), the columns of
    `order` and any others, which are kept. Each tree's leaves stand in that order, nulls
    first and equals by their hash; every `fanout` of them have one parent, the hash of
    their hashes, and so on up to the subroot. A tree of one leaf is its own subroot. The
    subroots, in the order of `tree` (null first), lead to the root the same way.

    `proof` lists for each level what stands left and right of the row's node among its
    siblings; `fold` turns leaf and proof into the root. Repeated rows are leaves each, and
    an empty table gives an empty manifest.
    """
    spark = leaves.sparkSession
    folder = scratch_dir(spark, "leaves")
    leaves.write.parquet(folder)
    trees = _Forest(spark.read.schema(leaves.schema).parquet(folder), (*order, "leaf"), fanout, block_leaves)
    subroots = trees.above.filter("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("leaf"))
    last = _Forest(subroots, ("of",), fanout, block_leaves)
    top = last.proved(last.above).select("of", F.col("root"), F.col("proof").alias("rest"))
    above = trees.above.withColumnRenamed("root", "subroot").join(top, F.col("tree").eqNullSafe(F.col("of")))
    return trees.proved(above.select("tree", "block", "subroot", "root", F.concat("proof", "rest").alias("proof")))
