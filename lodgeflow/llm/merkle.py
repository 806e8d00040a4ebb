"""Merkle manifest of a dataset: one root for all rows, and a witness for each that ties it to the root.

Trees grow by appending.  A block of leaves, whose first place is a multiple of
its size, is streamed into a stack of open subtrees; when a sibling of equal
height completes, the two become one, and every leaf below extends its partial
witness by the root on the other side.  Block roots are appended to a tree of
their own in the same way, block by block, until one root is left, so no task
ever holds more than one block.

Digests are lower-case hexadecimal SHA-256 of their parts joined as text.  Each
two neighbours of a level become a node of the next one; a last node without a
neighbour is hashed by itself, and a level of one node is the root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgeflow.functions.sizing import broadcast_if_small
from lodgeflow.llm.staging import stage

# A task grows one block at a time, of two to the power of this many leaves.
BLOCK_LEVELS = 12

# Steps of a witness from leaf to root: the sibling's side and its digest, or a node hashed by itself.
LEFT, RIGHT, ALONE = b"<", b">", b"."


def leaf_digest(columns: list[Column]) -> Column:
    """Digest of a row's values in order: each as its UTF-8 byte count, a colon and its text, or ``-`` for null."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class GrowingTree:
    """Open subtrees of an append-only tree, and the witnesses of its leaves as far as they are known."""

    def __init__(self) -> None:
        self.witnesses: list[bytearray] = []
        self._open: list[tuple[int, str, int]] = []  # height, root and first leaf, of falling height

    def _extend(self, first: int, end: int, step: bytes) -> None:
        for witness in self.witnesses[first:end]:
            witness += step

    def _settle(self, height: int, root: str, first: int) -> None:
        """Add a complete subtree, joining it with its left sibling as long as there is one."""
        while self._open and self._open[-1][0] == height:
            _, left, left_first = self._open.pop()
            self._extend(left_first, first, RIGHT + bytes.fromhex(root))
            self._extend(first, len(self.witnesses), LEFT + bytes.fromhex(left))
            height, root, first = height + 1, _digest(left, root), left_first
        self._open.append((height, root, first))

    def append(self, leaf: str) -> None:
        self.witnesses.append(bytearray())
        self._settle(0, leaf, len(self.witnesses) - 1)

    def close(self, least_height: int = 0) -> str:
        """The root once no leaf follows; a part of a larger tree is raised to that part's height."""
        while len(self._open) > 1 or self._open[0][0] < least_height:
            height, root, first = self._open.pop()
            self._extend(first, len(self.witnesses), ALONE)
            self._settle(height + 1, _digest(root), first)
        return self._open[0][1]


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in the order of their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all partitions; a place is the row's position in its
    partition plus the tree's rows in earlier ones, of which there is one count
    for each partition and tree.
    """
    row = F.monotonically_increasing_id()
    rows = stage(nodes.orderBy("tree", *order).withColumn("row", row), "tree-order")
    part = F.shiftright("row", 33)
    counts = rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("held"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    shifts = counts.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("size"))
    return (
        rows.withColumn("part", part)
        .join(broadcast_if_small(shifts), ["tree", "part"])
        .withColumn("place", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )


def _grow(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest and more) with each one's ``witness`` and its tree's ``root``."""
    leaves = 1 << levels
    added = StructType().add("block", "long").add("witness", "binary").add("root", "string")

    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree = GrowingTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(levels if block["size"][0].as_py() > leaves else 0)
        witnesses = pa.array(map(bytes, tree.witnesses), pa.binary(), size=len(block))
        return block.append_column("witness", witnesses).append_column("root", pa.array([root] * len(block)))

    blocks = nodes.withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
    grown = stage(blocks.applyInArrow(append_block, StructType([*nodes.schema, *added])), "tree-blocks")
    heads = grown.where(F.col("place") % leaves == 0).select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("size") / leaves).cast("long").alias("size"),
        F.col("root").alias("digest"),
    )
    if heads.where("size > 1").isEmpty():
        return grown.drop("block")
    above = _grow(heads, levels).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), F.col("root").alias("top"))
    return grown.join(broadcast_if_small(above), ["tree", "block"]).select(
        *nodes.columns, F.concat("witness", "rest").alias("witness"), F.col("top").alias("root")
    )


def build_manifest(
    rows: DataFrame, leaf: str = "leaf", tree: str = "lang", order: str = "doc_id", block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``rows`` with the root of their tree, the root of all trees and the witness that leads there.

    Every value of the column ``tree`` has a tree of its own, null included,
    whose leaves ascend by ``order``, nulls first; rows that tie ascend by
    ``leaf``, so repeated rows have defined places.  The trees' roots, ascending
    by value, are the leaves of the last tree.  Adds ``subroot``, ``root`` and
    ``witness`` in place of columns so named.  All other columns travel through
    the sort: pass only those that are needed.  An empty table has no rows and no root.
    """
    carried = [F.col(f"`{name}`") for name in rows.columns if name not in ("subroot", "root", "witness")]
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(
        name.alias("tree"), F.col(order).alias("sort_key"), F.col(leaf).alias("digest"), F.struct(*carried).alias("row_values")
    )
    grown = _grow(_placed(stage(leaves, "leaves"), ["sort_key", "digest"]), block_levels)
    subroots = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    tops = _grow(_placed(subroots, ["name"]), block_levels).select(
        F.col("name").alias("tree"), F.col("witness").alias("rest"), F.col("root").alias("top")
    )
    return grown.join(broadcast_if_small(tops), "tree").select(
        "row_values.*",
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("witness", "rest").alias("witness"),
    )


def fold(leaf: str, witness: bytes) -> tuple[str, str]:
    """The root that a leaf and its witness lead to, and the digest of the witness's siblings."""
    siblings, at = [], 0
    while at < len(witness):
        side = witness[at : at + 1]
        if side == ALONE:
            leaf, at = _digest(leaf), at + 1
            continue
        sibling, at = witness[at + 1 : at + 33].hex(), at + 33
        siblings.append(sibling)
        leaf = _digest(sibling, leaf) if side == LEFT else _digest(leaf, sibling)
    return leaf, _digest(*siblings)


def fold_witnesses(df: DataFrame, leaf: str = "leaf", witness: str = "witness") -> DataFrame:
    """``df`` with ``folded_root``, where each row's leaf leads by its witness, and ``proof_sha256`` of the siblings.

    A row is as it was when the manifest was built exactly if ``folded_root`` is
    the manifest's root.  A null leaf or witness gives nulls.
    """

    @F.arrow_udf("struct<folded_root: string, proof_sha256: string>")
    def folded(leaves: pa.Array, witnesses: pa.Array) -> pa.Array:
        pairs = zip(leaves.to_pylist(), witnesses.to_pylist())
        found = [(None, None) if None in pair else fold(*pair) for pair in pairs]
        columns = [pa.array([row[at] for row in found], pa.string()) for at in (0, 1)]
        return pa.StructArray.from_arrays(columns, names=["folded_root", "proof_sha256"])

    both = df.withColumn("folded_root", folded(leaf, witness))
    return both.withColumns({"folded_root": F.col("folded_root.folded_root"), "proof_sha256": F.col("folded_root.proof_sha256")})
