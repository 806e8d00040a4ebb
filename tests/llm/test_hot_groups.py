"""Searches whose rows crowd into few groups, against comparing everything; numbers are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lodgeflow.llm import bit_sliced, simhash
from lodgeflow.llm.components import connected_components


def _groups(values: list[int], pairs) -> dict[int, int]:
    least = {value: value for value in values}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("bucket_rows", [3, 40, 8192])
def test_crowded_fingerprints_are_compared_in_parts(spark, bucket_rows):
    chance = np.random.default_rng(8)
    # All share their lower 44 bits, and with them one bucket.
    high = np.unique(chance.integers(0, 2**20, 300).astype(np.uint64))
    values = ((high << np.uint64(44)) | np.uint64(0x5A5A5A5A5A5)).view(np.int64)
    apart = np.bitwise_count((values[:, None] ^ values[None]).view(np.uint64))
    close = {(int(values[a]), int(values[b])) for a, b in zip(*np.nonzero(apart <= 4)) if a < b}
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    links = simhash.link_fingerprints(frame, bucket_rows=bucket_rows)
    assert {(min(r), max(r)) for r in links.collect()} <= {(min(p), max(p)) for p in close}
    found = {r["node"]: r["component"] for r in connected_components(links, "left", "right").collect()}
    want = _groups(values.tolist(), close)
    assert {v: found.get(v, v) for v in values.tolist()} == want


def test_narrower_keys_still_meet():
    chance = np.random.default_rng(9)
    left = chance.integers(-(2**63), 2**63, 400)
    flips = [sum(1 << int(b) for b in chance.choice(64, chance.integers(0, 5), replace=False)) for _ in left]
    right = (left.view(np.uint64) ^ np.array(flips, np.uint64)).view(np.int64)
    same = np.full(len(left), 77)
    for level in range(simhash.SPLITS):
        assert (simhash.split_keys(same, left, level) == simhash.split_keys(same, right, level)).any(axis=1).all()


def test_top_k_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 50)
    chance = np.random.default_rng(10)
    vectors = chance.integers(-3, 4, (400, 4)) / 4
    rows = [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)] + [(900, [1.0, 2.0], 1), (901, [2.0, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block long")
    found = bit_sliced.top_k(frame, frame.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = {(900, 1, 901, 4 * 65536)}
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(400), -scores)) if n != query][:5]
        want |= {(query, rank, int(n), int(scores[n])) for rank, n in enumerate(best, 1)}
    assert {tuple(row) for row in found} == want
    assert bit_sliced.top_k(frame.limit(0), frame, 5).count() == bit_sliced.top_k(frame, frame.limit(0), 5).count() == 0
