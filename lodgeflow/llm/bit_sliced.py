"""Exact top-k inner products on a bit-sliced index.

Vectors are quantised to integers.  The index holds, for a block of vectors and
each component, one bitmap for every bit.  A query adds the slices of all
components, each as often as its own bits say, with bitmap arithmetic: three
bitmaps of one weight become a sum and a carry until one bitmap is left of each
weight, and those are the bits of all scores at once.  Going down from the most
significant one leaves the best rows; those still equal at the boundary are told
apart by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.staging import stage

# Vectors of a block; every query is sent to each block once.
BLOCK_ROWS = 32_768
SCALE = 256


def quantised(column: str) -> F.Column:
    """Components times 256, rounded down; null for vectors with null or non-finite ones."""
    whole = F.transform(column, lambda x: F.floor(SCALE * x.cast("double")))
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, whole)


def build_slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps by component and bit, of how far each value lies above the component's least one."""
    shifted = (values - values.min(axis=0)).astype(np.uint64)
    bits = max(int(shifted.max()).bit_length(), 1)
    rows = -len(values) % 64
    padded = np.pad(shifted, ((0, rows), (0, 0)))
    slices = [
        np.packbits((padded >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1, bitorder="little")
        for bit in range(bits)
    ]
    return np.ascontiguousarray(np.stack(slices, axis=1)).view(np.uint64)


def _add_slices(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the bits of all scores, up to a constant that the query's rows share.

    A negative component adds the complement of its slices, which grows as the
    value falls.
    """
    weights: list[list[np.ndarray]] = []
    size = np.abs(query)
    flipped = np.where((query < 0)[:, None, None], ~slices, slices)
    for power in range(int(size.max(initial=0)).bit_length()):
        chosen = flipped[(size >> power & 1).astype(bool)]
        for bit in range(slices.shape[1]):
            while len(weights) <= power + bit:
                weights.append([])
            weights[power + bit].append(chosen[:, bit])
    total, carried = [], np.empty((0, slices.shape[2]), np.uint64)
    at = 0
    while at < len(weights) or len(carried):
        stack = np.concatenate([*(weights[at] if at < len(weights) else []), carried])
        carries = []
        while len(stack) > 2:
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            stack = np.concatenate([half ^ c, stack[3 * third :]])
        if len(stack) == 2:
            carries.append((stack[0] & stack[1])[None])
            stack = (stack[0] ^ stack[1])[None]
        total.append(stack[0] if len(stack) else np.zeros(slices.shape[2], np.uint64))
        carried = np.concatenate(carries) if carries else carried[:0]
        at += 1
    return total


def top_rows(slices: np.ndarray, query: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best allowed rows; of equal ones at the boundary, the first."""
    sure, open_rows = np.zeros_like(allowed), allowed
    for level in reversed(_add_slices(slices, query)):
        high = open_rows & level
        if int(np.bitwise_count(sure | high).sum()) > count:
            open_rows = high
        else:
            sure, open_rows = sure | high, open_rows & ~level
    chosen = np.nonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))[0]
    equal = np.nonzero(np.unpackbits(open_rows.view(np.uint8), bitorder="little"))[0]
    return np.concatenate([chosen, equal[: count - len(chosen)]])


class Block:
    """One block of the index, ready for queries."""

    def __init__(self, ids: bytes, components: bytes, slices: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.values = np.frombuffer(components, np.int64).reshape(len(self.ids), -1)
        self.slices = np.frombuffer(slices, np.uint64).reshape(self.values.shape[1], -1, -(-len(self.ids) // 64))
        rows = np.arange(self.slices.shape[2] * 64) < len(self.ids)
        self.everyone = np.packbits(rows, bitorder="little").view(np.uint64)

    def best(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best vectors but the query's own."""
        allowed = self.everyone
        own = np.searchsorted(self.ids, query_id)
        if own < len(self.ids) and self.ids[own] == query_id:
            allowed = allowed.copy()
            allowed[own // 64] &= ~np.uint64(1 << int(own) % 64)
        rows = top_rows(self.slices, query, allowed, count)
        return self.ids[rows], self.values[rows] @ query


def _search(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of each query in its block; a block's own row stands before its queries."""
    block, place = None, None
    for batch in batches:
        places = list(zip(batch["size"].to_pylist(), batch["block"].to_pylist()))
        found = [(np.empty(0, np.int64),) * 3]
        for at, here in enumerate(places):
            if batch["slices"][at].is_valid:
                block, place = Block(*(batch[name][at].as_py() for name in ("ids", "components", "slices"))), here
            elif here == place:  # else no vector is as long as this query
                query_id = batch["query_id"][at].as_py()
                ids, scores = block.best(query_id, batch["vector"][at].values.to_numpy(), count)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def top_k(
    vectors: DataFrame, queries: DataFrame, count: int, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's best other vectors.

    Ties go to the smaller id.  Vectors that are null, empty or hold null or
    non-finite components take no part, and vectors of different lengths are not
    compared.  The index is shuffled once: its blocks stay where they are, and the
    queries stream past each of them, which returns ``count`` rows a query.
    """
    sound = vectors.select(F.col(vec_id).alias("vec_id"), quantised(embedding).alias("vector")).where(
        "size(vector) > 0"
    )
    asked = queries.select(F.col(vec_id).alias("vec_id"), quantised(embedding).alias("vector")).where(
        "size(vector) > 0"
    )
    blocks = max(1, -(-sound.count() // BLOCK_ROWS))

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        components = np.stack(group["vector"].to_numpy()).astype(np.int64)
        first = group.iloc[0]
        return pd.DataFrame(
            {
                "size": [first["size"]],
                "block": [first["block"]],
                "ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                "components": [components.tobytes()],
                "slices": [build_slices(components).tobytes()],
            }
        )

    index = stage(
        sound.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .groupBy("size", "block")
        .applyInPandas(gather, "size int, block long, ids binary, components binary, slices binary"),
        "vector-blocks",
    )

    spread = asked.select(
        F.size("vector").alias("size"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.col("vec_id").alias("query_id"),
        "vector",
    )
    # Four partitions a block, as few blocks then fall to the same task.
    met = index.unionByName(spread, allowMissingColumns=True).repartition(4 * blocks, "size", "block")
    best = met.sortWithinPartitions("size", "block", F.col("slices").isNull()).mapInArrow(
        lambda batches: _search(batches, count), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )
