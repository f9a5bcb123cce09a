"""Placing rows on shards with a weighted hash tree.

A row descends from regions to racks to shards. On each level every child
draws a number from the row's key and its own name, scaled by the child's
weight, and the smallest wins. A draw depends on nothing else, so when a
weight changes, rows move only between the subtree whose weight changed and
its siblings. A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import let, materialise

Tree = dict  # a child's name -> its own children, or (shard number, weight) for a leaf


def shard_tree(shards: int, first: int = 8, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards ``0 .. shards - 1`` of equal weight. The ``first`` of them fill racks, and these regions.

    Every later shard is a region of its own, so a count has one layout, whether it was grown to or built at once,
    and from ``first`` on a new shard takes rows only into itself. Start large sets with a large ``first``.
    """
    tree: Tree = {}
    for s in range(min(shards, first)):
        rack = s // per_rack
        tree.setdefault(f"region-{rack // racks}", {}).setdefault(f"rack-{rack}", {})[f"shard-{s}"] = (s, 1.0)
    for s in range(first, shards):
        tree = with_shard(tree, s)
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard in a region of its own."""
    return {**tree, f"added-{shard}": {f"rack-of-{shard}": {f"shard-{shard}": (shard, weight)}}}


def weight_of(node: Tree | tuple) -> float:
    return node[1] if isinstance(node, tuple) else sum(map(weight_of, node.values()))


def _nodes(tree: Tree) -> tuple[list[list[dict]], int]:
    """The children of every inner node with their paths and weights, the root first, and the number of levels.

    ``next`` is a child's own place in the list, or ``-1 - shard`` for a leaf. Children without weight are left out.
    """
    nodes: list[list[dict]] = []

    def add(node: Tree, path: str) -> int:
        children: list[dict] = []
        nodes.append(children)
        depth = 0
        for name, child in node.items():
            if weight_of(child) > 0:
                leaf = isinstance(child, tuple)
                children.append({"path": f"{path}/{name}", "weight": weight_of(child), "next": -1 - child[0] if leaf else len(nodes)})
                depth = max(depth, 0 if leaf else add(child, f"{path}/{name}"))
        return depth + 1

    levels = add(tree, "")
    return nodes, levels


def place(key: Column, tree: Tree) -> Column:
    """The shard number that ``key`` reaches from the root of ``tree``. All rows with a NULL key share a shard.

    On each level only the children of the node reached so far draw.
    """
    nodes, levels = _nodes(tree)
    table = F.from_json(F.lit(json.dumps(nodes)), "array<array<struct<path:string,weight:double,next:int>>>")

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["path"]), 11).cast("double") + 0.5) / 2.0 ** 53
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["next"].alias("next"))

    def descend(node: Column) -> Column:
        return F.when(node < 0, node).otherwise(F.array_min(F.transform(F.get(table, node), draw))["next"])

    reached = F.lit(0)
    for _ in range(levels):
        reached = let(reached, descend)
    return -1 - reached


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers a shard's rows from 0 without gaps; ``grown_shard`` is the row's place in
    the tree ``grown``. ``doc_id`` alone decides, so equal ids share a shard, and so do all rows without one.
    An empty table stays empty.
    """
    key = F.col("doc_id")
    placed = materialise(docs.select(
        F.struct("*").alias("doc"), place(key, tree).alias("shard"), (place(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part")), "shards")
    # Rows are numbered within a shard's share of one written partition, and those are added up.
    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("within", within).join(offsets, ["shard", "part"]).select(
        "doc", "shard", (F.col("before") + F.col("within")).alias("slot"), "grown_shard")
