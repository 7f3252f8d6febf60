"""A Merkle manifest of a dataset: one digest for all rows, with a proof for each.

Every row is a leaf.  The leaves of each source form a tree, and the sources'
roots form one more tree, whose root stands for the whole dataset.  A row's
proof is what it takes to compute that root from its leaf alone, so whoever
holds the root can check a copy of any row without the others.

Each tree is cut into blocks of ``BLOCK`` neighbouring nodes.  On the way up,
a block shrinks to one node of the next level, until a tree is down to one.  On
the way back, each block meets the few outer nodes that its rows need: one
cogrouped call reduces it again, joins the proofs and folds the received leaves.
No task sees more than a block, however many rows a source has.

Null values have a digest of their own.  Rows with equal keys are ordered by
their leaves, and repeated rows are leaves of their own.  An empty table gives
an empty manifest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgate.llm.ordering import number_in_order
from rowgate.workspace import cut_lineage

#: Children of a node.
FANOUT = 3
#: Levels that one block spans.
HEIGHT = 6
BLOCK = FANOUT**HEIGHT
#: Columns that a leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: One run of siblings on the way to the root: the own place in it and the others' digests, left to right.
STEP = "struct<place: int, others: array<string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """The SHA-256 of values in order: ``-`` for null, else length in bytes, a colon and the value."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, values)), 256)


def node_digest(children: Sequence[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(nodes: list[str], whole: bool) -> list[list[str]]:
    """A block's nodes, level by level; a block that is a whole tree ends at one node."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= HEIGHT:
        below = levels[-1]
        levels.append([node_digest(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def fold(leaf: str, proof: Sequence[tuple[int, Sequence[str]]]) -> str:
    """The root that follows from a leaf and its proof."""
    for place, others in proof:
        leaf = node_digest([*others[:place], leaf, *others[place:]])
    return leaf


def _shrink(block: pd.DataFrame) -> pd.DataFrame:
    """One node of the next level in place of a block."""
    block = block.sort_values("at")
    whole = block["size"].iloc[0] <= BLOCK
    top = _levels(block["node"].tolist(), whole)[-1][0]
    first = block.iloc[:1]
    return pd.DataFrame({"tree": first["tree"], "at": first["at"] // BLOCK, "size": -(-first["size"] // BLOCK), "node": top})


def _proofs(block: pd.DataFrame) -> list[list[tuple[int, list[str]]]]:
    """For each node of a sorted block, its siblings on every level of the block."""
    nodes = block["node"].tolist()
    levels = _levels(nodes, block["size"].iloc[0] <= BLOCK)
    proofs = []
    for i in range(len(nodes)):
        steps = []
        for level in levels[:-1]:
            first = i - i % FANOUT
            run = level[first:first + FANOUT]
            steps.append((i - first, run[:i - first] + run[i - first + 1:]))
            i //= FANOUT
        proofs.append(steps)
    return proofs


def _met(outer: pd.DataFrame) -> tuple[str, list[tuple[int, list[str]]]]:
    """The source's root and the outer steps of the one node that a block has become."""
    return outer["subroot"].iloc[0], [(step["place"], list(step["others"])) for step in outer["proof"].iloc[0]]


def _rows(steps: Sequence[tuple[int, list[str]]]) -> list[dict]:
    return [{"place": place, "others": others} for place, others in steps]


def _extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of inner nodes: their steps within the block, then those of the block."""
    block = block.sort_values("at")
    subroot, above = _met(outer)
    proofs = [_rows(own + above) for own in _proofs(block)]
    return pd.DataFrame({"tree": block["tree"], "at": block["at"], "subroot": subroot, "proof": proofs})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """All levels of blocks over ``(tree, at, size, node)``, until every tree is one node."""
    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = levels[-1].select("tree", "at", "size", "node").groupBy("tree", F.expr(f"at div {BLOCK}"))
        levels.append(cut_lineage(blocks.applyInPandas(_shrink, "tree long, at long, size long, node string")))
    return levels


def _meet(nodes: DataFrame, outer: DataFrame):
    """Blocks of nodes, each beside the proof of the node that it becomes."""
    return nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(outer.groupBy("tree", "at"))


def _descend(levels: Sequence[DataFrame], outer: DataFrame) -> DataFrame:
    """Proofs of the lowest of ``levels``, given those of the nodes above the highest one."""
    for nodes in reversed(levels):
        outer = _meet(nodes, outer).applyInPandas(_extend, _PROOFS)
    return outer


_PROOFS = f"tree long, at long, subroot string, proof array<{STEP}>"


def build_manifest(docs: DataFrame, received: Mapping[str, Column] | None = None, *, fields: Sequence[str] = FIELDS,
                   key: str = "doc_id", source: str = "source", with_proof: bool = False) -> DataFrame:
    """``(key, leaf, subroot, root, proof_sha256, folded_root, verified)`` for every row.

    ``received`` gives the columns in which a copy of the rows may differ, by
    name.  ``folded_root`` follows from the received row and the true proof, and
    ``verified`` tells whether it is the root.  ``with_proof`` adds the proof
    itself, as :func:`fold` takes it.
    """
    values = {c: F.col(c) for c in fields}
    leaves = cut_lineage(docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), row_digest(values.values()).alias("node"),
        row_digest((values | dict(received or {})).values()).alias("received")))
    placed = number_in_order(leaves, "source", "key", "node")
    # A tree is known by the position of its first leaf, which ascends with the source.
    trees = placed.groupBy(F.col("source").alias("own")).agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(trees, F.col("source").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("at") - F.col("tree")).alias("at"), "size", "node", "key", "received")

    inner = _climb(leaves)
    subroots = number_in_order(inner[-1].select(F.col("tree").alias("source"), F.col("node")), "source")
    top = _climb(subroots.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(subroots.count()).alias("size"), "node"))
    root = (top[-1].first() or {"node": None})["node"]
    start = docs.sparkSession.createDataFrame([(0, 0, None, [])], _PROOFS)
    of_sources = _descend(top[:-1], start).select("at", "proof")
    outer = subroots.join(of_sources, "at").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("node").alias("subroot"), "proof")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        subroot, steps = _met(above)
        proofs = [own + steps for own in _proofs(block)]
        folded = [fold(leaf, proof) for leaf, proof in zip(block["received"], proofs)]
        found = pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": subroot, "root": root,
            "proof_sha256": [node_digest([d for _, others in proof for d in others]) for proof in proofs],
            "folded_root": folded, "verified": [f == root for f in folded]})
        return found.assign(proof=list(map(_rows, proofs))) if with_proof else found

    schema = (f"key {docs.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    found = _meet(leaves, _descend(inner[1:-1], outer)).applyInPandas(
        finish, schema + f", proof array<{STEP}>" * with_proof)
    return found.withColumnRenamed("key", key)
