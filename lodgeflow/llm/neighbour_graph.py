"""Near-duplicate vectors by hierarchical navigable small-world graphs.

The vectors of a label are dealt to shards, each with a graph of its own, and
every vector is looked up in every shard.  The upper layers of a graph hold ever
fewer vectors and lead a search near its goal; in the lowest, a beam follows the
closest neighbours.  Each lookup is audited against all vectors of the shard for
an even sample of queries, and beams widen until no link of the sample is
missed.  Searches advance together, so their steps are array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.staging import stage

SHARD_ROWS = 8_192
DEGREE = 16
# Links of a vector at most; the last is kept for one that nothing else leads to.
WIDTH = 2 * DEGREE + 1
BUILD_BEAM = 48
FIRST_BEAM = 32
AUDITED_QUERIES = 1_024

_TOGETHER = 512
_ROUNDING = 1e-4


def _diverse(similar: np.ndarray, between: np.ndarray, most: int) -> np.ndarray:
    """Which candidates, in falling similarity, are closer to the vector than to any one kept before."""
    kept = np.zeros(similar.shape, bool)
    nearest = np.full(similar.shape, -np.inf, np.float32)  # to a kept candidate
    for at in range(similar.shape[1]):
        new = (similar[:, at] > nearest[:, at]) & (kept.sum(axis=1) < most) & (similar[:, at] > -np.inf)
        kept[:, at] = new
        nearest = np.where(new[:, None], np.maximum(nearest, between[:, at]), nearest)
    return kept


def _choose(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` neighbours of each vector in ``own``, diverse ones first; -1 where there are fewer."""
    near = vectors[candidates]
    similar = np.einsum("bkd,bd->bk", near, vectors[own])
    similar[(candidates < 0) | (candidates == own[:, None])] = -np.inf
    order = np.argsort(-similar, axis=1, kind="stable")
    candidates, similar = np.take_along_axis(candidates, order, 1), np.take_along_axis(similar, order, 1)
    repeated = np.zeros(candidates.shape, bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    similar[repeated] = -np.inf
    near = vectors[candidates]
    kept = _diverse(similar, near @ near.transpose(0, 2, 1), most)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :most]  # then the closest of the others
    chosen = np.take_along_axis(candidates, order, 1)
    return np.where(np.take_along_axis(similar, order, 1) > -np.inf, chosen, -1).astype(np.int32)


def beam_search(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest vectors that each query reaches, in falling similarity, and how similar they are."""
    count = len(queries)
    rows = np.arange(count)
    found = np.full((count, beam), -1, np.int32)
    similar = np.full((count, beam), -np.inf, np.float32)
    open_ = np.zeros((count, beam), bool)
    seen = np.zeros((count, len(vectors) + 1), bool)  # the last column stands for "none"
    fresh = entries.reshape(count, -1)
    while len(rows):
        fresh = np.sort(fresh, axis=1)
        new = (fresh >= 0) & ~seen[rows[:, None], fresh]
        new[:, 1:] &= fresh[:, 1:] != fresh[:, :-1]
        seen[rows[:, None], fresh] = True
        reached = np.where(new, np.einsum("bkd,bd->bk", vectors[fresh], queries[rows]), -np.inf)
        joined = np.concatenate([similar[rows], reached], axis=1)
        order = np.argsort(-joined, axis=1, kind="stable")[:, :beam]
        similar[rows] = np.take_along_axis(joined, order, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], fresh], axis=1), order, 1)
        opened = np.concatenate([open_[rows], new], axis=1)
        open_[rows] = np.take_along_axis(opened, order, 1) & (similar[rows] > -np.inf)
        rows = rows[open_[rows].any(axis=1)]
        waiting = open_[rows]
        first = np.cumsum(waiting, axis=1)
        taken = waiting & (first <= 4)  # the four best that have not been followed yet
        open_[rows] &= ~taken
        nodes = np.full((len(rows), 4), -1, np.int32)
        at, column = np.nonzero(taken)
        nodes[at, first[at, column] - 1] = found[rows[at], column]
        fresh = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(rows), -1 if len(rows) else 4)
    return found, similar


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Links of every vector by layer, the lowest last; -1 fills rows of fewer links."""
    order = np.random.default_rng(0)
    level = (-np.log(1 - order.random(len(vectors))) / np.log(DEGREE)).astype(int)
    graph: list[np.ndarray] = []
    for layer in range(level.max(), -1, -1):
        nodes = order.permutation(np.nonzero(level >= layer)[0]).astype(np.int32)
        nodes = nodes[np.argsort(-level[nodes], kind="stable")]  # searches enter by those of the layer above
        links = np.full((len(vectors), WIDTH), -1, np.int32)
        done = 0
        while done < len(nodes):
            batch = nodes[done : done + min(max(done, 64), _TOGETHER)]
            together = vectors[batch] @ vectors[batch].T
            nearest = np.argsort(-together, axis=1)[:, : DEGREE + 1]
            candidates = batch[nearest]
            if done:
                entries = _descend(vectors, graph, vectors[batch], nodes[0])
                entries = np.where((links[entries, 0] >= 0), entries, nodes[0])
                reached, _ = beam_search(vectors, links, vectors[batch], entries, BUILD_BEAM)
                candidates = np.concatenate([candidates, reached], axis=1)
            chosen = _choose(vectors, batch, candidates, DEGREE)
            links[batch, : chosen.shape[1]] = chosen
            _link_back(vectors, links, batch, chosen)
            done += len(batch)
        _bridge(vectors, links, nodes)
        if len(nodes) == 1:
            links[nodes[0], 0] = nodes[0]  # shows that it is here
        graph.append(links)
    return graph


def _bridge(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Link every vector that searches from the first one cannot reach to its closest reachable one."""
    reached = np.zeros(len(vectors) + 1, bool)  # the last stands for "none"
    fresh = nodes[:1]
    while True:
        while len(fresh):
            reached[fresh] = True
            following = np.unique(links[fresh])
            fresh = following[~reached[following] & (following >= 0)]
        lost = nodes[~reached[nodes]]
        if not len(lost):
            return
        free = np.nonzero(reached[:-1] & (links[:, -1] < 0))[0]
        closest = free[np.argmax(vectors[free] @ vectors[lost[0]])]
        links[closest, -1] = lost[0]
        fresh = lost[:1]


def _link_back(vectors: np.ndarray, links: np.ndarray, batch: np.ndarray, forward: np.ndarray) -> None:
    """Link the chosen neighbours to the batch; one with too many links keeps a diverse choice."""
    rows, columns = np.nonzero(forward >= 0)
    target, source = forward[rows, columns], batch[rows]
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    starts = np.nonzero(np.diff(target, prepend=-1))[0]
    place = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
    for at in range(0, int(place.max(initial=-1)) + 1, DEGREE):
        some = (place >= at) & (place < at + DEGREE)
        nodes, position = np.unique(target[some], return_inverse=True)
        offered = np.full((len(nodes), DEGREE), -1, np.int32)
        offered[position, place[some] - at] = source[some]
        known = np.concatenate([links[nodes, :-1], offered], axis=1)
        chosen = _choose(vectors, nodes, known, WIDTH - 1)
        links[nodes, : chosen.shape[1]] = chosen


def _descend(vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, start: int) -> np.ndarray:
    """An entry for the next layer: the closest vector that each layer above leads to."""
    entries = np.full(len(queries), start, np.int32)
    for at, links in enumerate(graph):
        if at == 0:
            held = np.nonzero(links[:, 0] >= 0)[0]
            entries[:] = held[0] if len(held) else start
        entries = beam_search(vectors, links, queries, entries, 4)[0][:, 0]
    return entries


def find_links(
    vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) at least ``least`` similar, by beams that widen until the audit passes.

    A query that is itself in the graph, ``queries`` being ``vectors``, also starts from its own place.
    """
    floor = least - _ROUNDING
    audited = np.linspace(0, len(queries) - 1, min(len(queries), AUDITED_QUERIES)).astype(int)
    expected = (queries[audited] @ vectors.T >= floor).sum(axis=1)
    beam = min(FIRST_BEAM, len(vectors))
    while True:
        left, right = [], []
        together = max(8, min(_TOGETHER, (1 << 16) // beam))
        for some in np.split(np.arange(len(queries)), range(together, len(queries), together)):
            entries = _descend(vectors, graph[:-1], queries[some], 0)[:, None]
            if queries is vectors:
                entries = np.concatenate([entries, some[:, None]], axis=1)
            found, similar = beam_search(vectors, graph[-1], queries[some], entries, beam)
            rows, columns = np.nonzero(similar >= floor)
            left.append(some[rows])
            right.append(found[rows, columns])
            full = np.nonzero(similar[:, -1] >= floor)[0]  # there may be more links than the beam holds
            for part in np.split(full, range(64, len(full), 64)):
                rows, nodes = _flood(vectors, graph[-1], queries[some[part]], found[part], floor)
                left.append(some[part[rows]])
                right.append(nodes)
        rows, nodes = np.concatenate(left), np.concatenate(right)
        counts = np.bincount(np.unique(rows * len(vectors) + nodes) // len(vectors), minlength=len(queries))
        if beam == len(vectors) or (counts[audited] >= expected).all():
            return rows, nodes
        beam = min(4 * beam, len(vectors))


def _flood(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, floor: float
) -> tuple[np.ndarray, np.ndarray]:
    """Every vector similar to a query that links lead to through other such vectors."""
    seen = np.zeros((len(queries), len(vectors)), bool)
    rows, nodes = np.repeat(np.arange(len(queries)), found.shape[1]), found.ravel()
    seen[rows, nodes] = True
    all_rows, all_nodes = [rows], [nodes]
    while len(rows):
        following = links[nodes]
        rows, nodes = np.repeat(rows, following.shape[1]), following.ravel()
        new = (nodes >= 0) & ~seen[rows, nodes]
        codes = np.unique(rows[new] * len(vectors) + nodes[new])
        rows, nodes = codes // len(vectors), codes % len(vectors)
        seen[rows, nodes] = True
        near = np.einsum("bd,bd->b", vectors[nodes], queries[rows]) >= floor
        rows, nodes = rows[near], nodes[near]
        all_rows.append(rows)
        all_nodes.append(nodes)
    return np.concatenate(all_rows), np.concatenate(all_nodes)


def _same_group(pairs: np.ndarray, count: int) -> np.ndarray:
    """The smallest position reachable from each."""
    group = np.arange(count)
    while True:
        least = np.minimum(group[pairs[:, 0]], group[pairs[:, 1]])
        after = group.copy()
        np.minimum.at(after, pairs[:, 0], least)
        np.minimum.at(after, pairs[:, 1], least)
        after = after[after]
        if (after == group).all():
            return group
        group = after


def _unpack(row: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    ids = np.frombuffer(row["ids"], np.int64)
    copies = np.frombuffer(row["copies"], np.int64)
    exact = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
    layers = np.frombuffer(row["graph"], np.int32).reshape(-1, len(ids), WIDTH)
    return ids, copies, exact, list(layers)


def _search_cell(cell: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links within a shard, or between two, looked up from both sides."""
    shards = [_unpack(row) for _, row in cell.sort_values("shard").iterrows()]
    ids, copies = (np.concatenate([shard[at] for shard in shards]) for at in (0, 1))
    exact = np.concatenate([shard[2] for shard in shards])
    pairs = []
    for own, other in ((0, 0),) if len(shards) == 1 else ((0, 1), (1, 0)):
        begin = [0, len(shards[0][0])]
        vectors = shards[other][2].astype(np.float32)
        queries = vectors if own == other else shards[own][2].astype(np.float32)
        left, right = find_links(vectors, shards[other][3], queries, least)
        pairs.append(np.stack([left + begin[own], right + begin[other]], axis=1))
    found = np.sort(np.concatenate(pairs), axis=1)
    found = found[found[:, 0] < found[:, 1]]
    codes = np.unique(found[:, 0] * len(ids) + found[:, 1])
    found = np.stack([codes // len(ids), codes % len(ids)], axis=1)
    sure = np.concatenate(
        [
            np.einsum("bd,bd->b", exact[part[:, 0]], exact[part[:, 1]]) >= least
            for part in np.array_split(found, len(found) // 100_000 + 1)
        ]
    )
    found = found[sure]
    n_links = np.bincount(found[:, 0], copies[found[:, 1]], len(ids))
    n_links += np.bincount(found[:, 1], copies[found[:, 0]], len(ids))
    linked = np.nonzero(n_links)[0]
    root = ids[_same_group(found, len(ids))]
    return pd.DataFrame({"first_id": ids[linked], "n_links": n_links[linked].astype(np.int64), "root": root[linked]})


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every vector.

    Vectors link when their labels are equal and their cosine, in double
    precision, is ``least_cosine`` or more.  Vectors without a label, and those
    that are null, zero or hold null or non-finite components, link with
    nothing.  Copies are searched for once and counted each.
    """
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.col(label).alias("label"),
        F.transform(embedding, lambda x: x.cast("double") + 0.0).alias("vector"),
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    distinct = stage(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    keys = ("label", "size")
    sizes = distinct.groupBy("label", F.size("vector").alias("size")).agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    dealt = distinct.withColumn("size", F.size("vector")).join(sizes.hint("rebalance"), list(keys))
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("first_id"), "shards"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_id")
        exact = np.stack(group["vector"].to_numpy()).astype(np.float64)
        exact /= np.abs(exact).max(axis=1, keepdims=True)  # squares of very large or small components stay finite
        exact /= np.linalg.norm(exact, axis=1, keepdims=True)
        made = {
            "ids": group["first_id"].to_numpy(np.int64).tobytes(),
            "copies": group["copies"].to_numpy(np.int64).tobytes(),
            "vectors": exact.tobytes(),
            "graph": np.stack(build_graph(exact.astype(np.float32))).tobytes(),
        }
        return group[["label", "size", "shards", "shard"]].head(1).assign(**made)

    graphs = stage(
        dealt.groupBy(*keys, "shard").applyInPandas(
            build,
            f"label {dict(distinct.dtypes)['label']}, size int, shards long, shard long, "
            "ids binary, copies binary, vectors binary, graph binary",
        ),
        "vector-graphs",
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    cells = graphs.withColumn("other", other).withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )
    found = stage(
        cells.groupBy(*keys, "low", "high").applyInPandas(
            lambda cell: _search_cell(cell, least_cosine), "first_id long, n_links long, root long"
        ),
        "vector-links",
    )
    components = connected_components(found, "first_id", "root").select(F.col("node").alias("first_id"), "component")
    counts = found.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    known = distinct.join(counts, "first_id", "left").join(components, "first_id", "left")
    known = stage(
        known.select(
            "label",
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        ),
        "vector-groups",
    )
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
