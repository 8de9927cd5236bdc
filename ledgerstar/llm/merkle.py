"""A hash tree over a dataset, with a witness for every row.

The rows of each group are leaves in order, and every ``FAN`` consecutive nodes
become one parent until a single node remains; the groups' nodes are joined to
one root in the same way.  A row's witness holds the siblings on its way up, so
anyone can recompute the root from the row alone and see whether it was changed.

Leaves are appended one after the other.  Every subtree that is still open keeps
the witnesses of its members as far as they go, and each completed run of
siblings extends them.  A group may hold a third of all rows, so its leaves are
dealt out in aligned blocks: each block is appended on its own, and the block
roots are appended like leaves, until one block holds them all.  Witnesses above
a block are then handed down to its members.  Only digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.llm.shared import stored

FAN = 16
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
DIGEST = 64  # characters
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
WITNESS = "array<struct<before:string,after:string>>"


class Appender:
    """Appends digests to a tree; ``steps[level][i]`` are the siblings of node i of that level."""

    def __init__(self) -> None:
        self._open: list[list[str]] = [[]]
        self.steps: list[list[tuple[str, str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        if level == len(self._open):
            self._open.append([])
            self.steps.append([])
        self._open[level].append(digest)
        if len(self._open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings = "".join(self._open[level])
        self.steps[level] += [(siblings[:i], siblings[i + DIGEST:]) for i in range(0, len(siblings), DIGEST)]
        self._open[level] = []
        self.append(sha256(siblings.encode()).hexdigest(), level + 1)

    def finish(self, levels: int | None = None) -> str:
        """Complete the open runs up to ``levels``, or until one node remains; returns that node."""
        level = 0
        while level < levels if levels is not None else len(self.steps[level]) + len(self._open[level]) > 1:
            if self._open[level]:
                self._complete(level)
            level += 1
        return self._open[level][0]


def _append_block(nodes: pa.Table) -> tuple[np.ndarray, Appender, str]:
    """The nodes' order by position, the tree over them and its root."""
    order = np.argsort(nodes["position"].to_numpy(), kind="stable")
    tree = Appender()
    for digest in nodes["digest"].take(order).to_pylist():
        tree.append(digest)
    return order, tree, tree.finish(BLOCK_LEVELS if nodes["size"][0].as_py() > BLOCK else None)


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The root of every block of (tree, position, size, digest), as nodes of the same form."""
    def root(nodes: pa.Table) -> pa.Table:
        size = -(-nodes["size"][0].as_py() // BLOCK)
        block = nodes["position"][0].as_py() // BLOCK
        return pa.table({"tree": nodes["tree"][:1], "position": [block], "size": [size],
                         "digest": [_append_block(nodes)[2]]})

    return (nodes.select("tree", "position", "size", "digest").groupBy("tree", _block())
            .applyInArrow(root, "tree string, position long, size long, digest string"))


def _hand_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with subroot, root and witness, given those of their block roots."""
    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        order, tree, _ = _append_block(nodes)
        inherited = above["witness"][0].as_py()
        position = np.arange(len(order))
        # All siblings of the block once; each witness lists which of them it needs.
        levels = [level for level in tree.steps if level]
        first = np.cumsum([0, *map(len, levels)])
        places = [start + position // FAN ** i for i, start in enumerate(first[:-1])]
        places += [np.full(len(order), first[-1] + i) for i in range(len(inherited))]
        every = [step for level in levels for step in level] + [(s["before"], s["after"]) for s in inherited]
        before, after = zip(*every) if every else ((), ())
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                           fields=list(STEP))
        used = np.stack(places, 1).ravel() if places else np.array([], dtype=np.int64)
        offsets = np.arange(len(order) + 1, dtype=np.int32) * len(places)
        nodes = nodes.take(order)
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(order), pa.string()))
        return nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(offsets), steps.take(pa.array(used))))

    schema = StructType(list(nodes.schema) + list(above.select("subroot", "root", "witness").schema))
    return (nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "position"))
            .applyInArrow(extend, schema))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, their block roots, the roots of those, up to one node for each tree."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].where("size > 1").isEmpty():
        rounds.append(stored(_block_roots(rounds[-1]), "tree-nodes"))
    return rounds


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their position in their tree by ``order``, and the tree's size.

    Sorted rows are numbered where they lie; each part then learns how many
    rows of its tree lie in earlier parts.
    """
    placed = stored(rows.orderBy("tree", *order).withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("place", 33)), "tree-order")
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    starts = parts.select("tree", "part", (earlier - F.col("first")).alias("shift"),
                          F.sum("rows").over(tree).alias("size"))
    return (placed.join(starts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))
            .drop("place", "part", "shift"))


def with_witnesses(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with subroot (of their group), root (of all) and witness.

    A witness lists for every level the siblings before and after the node, each
    as joined digests; a node without siblings has empty ones.  Groups are
    ordered by name, null first.  Leaves with equal ``order`` follow their
    digests, so that repeated rows give the same root however they are read;
    a null ``order`` comes first.  No rows give no rows.  All columns are carried
    along, so leave long texts out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree")
    nodes = stored(_numbered(leaves.select(tree, F.col(leaf).alias("digest"), F.col(order).alias("order"),
                                           F.struct("*").alias("row")), ["order", "digest"]).drop("order"), "leaves")
    within = _rounds(nodes)
    groups = _numbered(within[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    across = _rounds(stored(groups, "groups"))
    nothing = F.array().cast(WITNESS).alias("witness")
    above = across[-1].select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), nothing)
    for nodes in reversed(across[:-1]):
        above = stored(_hand_down(nodes, above), "witnesses")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"),
                         F.col("digest").alias("subroot"), "root", "witness")
    for nodes in reversed(within[1:-1]):
        above = stored(_hand_down(nodes, above), "witnesses")
    return _hand_down(within[0], above).select("row.*", "subroot", "root", "witness")


def field_digest(*fields: Column | str) -> Column:
    """The SHA-256 of a row: of each value its length in bytes, a colon and the value, `-` for null."""
    def written(field: Column | str) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


def folded(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf's digest leads to along a witness."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def witness_digest(witness: Column | str = "witness") -> Column:
    """The SHA-256 of all siblings in a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)
