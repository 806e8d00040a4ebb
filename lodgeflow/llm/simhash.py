"""Near-duplicate texts by SimHash fingerprints and fuzzy hashing with the Golay code.

The binary Golay code places 4,096 codewords of 23 bits so that every 23-bit
word lies within three bits of exactly one.  A segment of a fingerprint gets as
keys the codewords that its own bits, and its bits with any one of them
flipped, decode to: one to six keys.  Two segments that differ in two bits or
fewer have a word halfway between them, so they share a key.

A fingerprint has three segments.  Of at most four differing bits,

* either some segment has none; then another has two at most, and the pair
  meets on the first segment's bits and a codeword of the second;
* or every segment has one; then two segments have just one each, which leaves
  half of either segment intact, and the third has two at most: the pair meets
  on the two halves and a codeword of the third.

So every pair within four bits shares a key of 32 bits or more, and few others do.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components
from lodgeflow.llm.staging import stage, whole_text

MAX_DISTANCE = 4
SEED = 42

# Lowest bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Members of a bucket that one task compares, and how often larger buckets are split.
BUCKET_ROWS = 8_192
SPLITS = 3

_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64 majority bits of a text's shingle hashes, as a signed integer.

    ASCII letters count as lower case and ASCII white space separates words.  A
    text of fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    last = max(len(words) - shingle_words, 0)
    ends = starts[min(shingle_words, len(words)) :]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.int64), last + 1
    for at in range(0, total, _BLOCK):
        spans = zip(starts[at : min(at + _BLOCK, total)], ends[at : at + _BLOCK])
        hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * ones > total, bitorder="little")
    return int(majority.view("<i8")[0])


def golay_table() -> np.ndarray:
    """The index of the codeword within three bits, for each of the 2**23 words."""
    generator = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
    numbers = np.arange(4096, dtype=np.uint32)
    codewords = np.zeros(4096, np.uint32)
    for bit in range(12):
        codewords ^= np.where(numbers >> bit & 1, np.uint32(generator << bit), np.uint32(0))
    errors = [sum(1 << bit for bit in bits) for size in range(4) for bits in combinations(range(23), size)]
    table = np.empty(1 << 23, np.uint16)
    table[codewords[:, None] ^ np.array(errors, np.uint32)] = numbers[:, None]
    return table


def nearby_codewords(segment: np.ndarray, length: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword indices of each segment and of the words one bit away, and which of them are new."""
    flips = np.array([0, *(1 << bit for bit in range(length))], np.uint32)
    codes = np.sort(table[segment.astype(np.uint32)[:, None] ^ flips], axis=1)
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    return codes.astype(np.int64), new


def fuzzy_keys(fingerprints: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (position of the fingerprint, key), by the module's two cases."""
    values = fingerprints.view(np.uint64)
    segments = [(values >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64) for low, n in SEGMENTS]
    halves = [(segment & 0x7FF, segment >> 11) for segment in segments]
    owners, keys, rule = [], [], 0
    for third, (_, length) in enumerate(SEGMENTS):
        codes, new = nearby_codewords(segments[third], length, table)
        first, second = (at for at in range(3) if at != third)
        intact = [segments[first], segments[second]]
        intact += [a << 11 | b for a in halves[first] for b in halves[second]]
        for bits in intact:
            packed = rule << 34 | bits[:, None] << 12 | codes
            owners.append(np.nonzero(new)[0])
            keys.append(packed[new])
            rule += 1
    return np.concatenate(owners), np.concatenate(keys)


def _differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))  # of a signed value it would count the magnitude


def _links_in_bucket(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the members of a bucket just as all close pairs would."""
    links, rest = [], members
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            near = _differing_bits(rest, frontier[0]) <= distance
            links += [(frontier[0], other) for other in rest[near]]
            frontier, rest = np.concatenate([frontier[1:], rest[near]]), rest[~near]
    return links


def _links_in_sorted(keys: np.ndarray, values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within each run of equal keys."""
    same = keys[1:] == keys[:-1]
    near = same & (_differing_bits(values[1:], values[:-1]) <= distance)
    links = list(zip(values[:-1][near], values[1:][near]))
    # Runs whose neighbours are not all close need every member looked at.
    starts = np.concatenate([[0], np.nonzero(~same)[0] + 1])
    ends = np.append(starts[1:], len(keys))
    gaps = np.concatenate([[0], np.cumsum(same & ~near)])
    for run in np.nonzero((ends - starts > 2) & (gaps[ends - 1] > gaps[starts]))[0]:
        links += _links_in_bucket(values[starts[run] : ends[run]], distance)
    return links


def split_keys(keys: np.ndarray, values: np.ndarray, level: int) -> np.ndarray:
    """Five narrower keys for each member of a bucket, one row a member.

    The 64 bits are dealt to five bands.  Up to four differing bits leave one
    band alike, so every close pair of a bucket still shares a key.  Each level
    deals the bits anew.
    """
    order = np.random.default_rng(level).permutation(64).astype(np.uint64)
    bits, found = values.view(np.uint64), []
    for band in range(MAX_DISTANCE + 1):
        mask = np.bitwise_or.reduce(np.uint64(1) << order[band :: MAX_DISTANCE + 1])
        mixed = (keys.view(np.uint64) ^ np.uint64(band + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ (bits & mask)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        found.append((mixed ^ mixed >> np.uint64(32)).view(np.int64))
    return np.stack(found, axis=1)


_TABLES: dict[str, np.ndarray] = {}


def _golay_table() -> np.ndarray:
    if "golay" not in _TABLES:
        _TABLES["golay"] = golay_table()
    return _TABLES["golay"]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Links (``left``, ``right``) that connect distinct fingerprints as all pairs within reach do.

    ``fingerprints`` has one column of distinct 64-bit values.  A bucket of n
    members gives at most a few links each instead of n * n pairs.  The members
    of a bucket of more than ``bucket_rows`` are dealt to narrower ones, which
    other tasks compare.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find pairs within {MAX_DISTANCE} bits, not {max_distance}")

    def keys(batches):
        table = _golay_table()
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2048):
                part = values[at : at + 2048]
                owners, found = fuzzy_keys(part, table)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(part[owners])], ["key", "value"])

    keyed, found = fingerprints.mapInArrow(keys, "key long, value long"), []
    for level in range(SPLITS + 1):
        most = bucket_rows if level < SPLITS else None
        sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
        compared = stage(
            sorted_keys.mapInArrow(_compare_buckets(max_distance, most, level), "left long, right long, key long"),
            "fingerprint-links",
        )
        found.append(compared.where("key IS NULL").select("left", "right"))
        keyed = compared.where("key IS NOT NULL").select("key", F.col("left").alias("value"))
        if keyed.isEmpty():
            break
    return reduce(DataFrame.union, found).distinct()


def _compare_buckets(distance: int, most: int | None, level: int):
    """Links within buckets, read in the order of their keys; members of those above ``most`` with new keys instead."""

    def compare(batches):
        keys = values = np.empty(0, np.int64)
        split = None  # the key of a bucket that is being dealt to narrower ones
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            last = np.searchsorted(keys, keys[-1])  # this bucket may go on
            if most is not None:
                starts = np.concatenate([[0], np.nonzero(np.diff(keys))[0] + 1])
                sizes = np.diff(np.append(starts, len(keys)))
                large = np.repeat((sizes > most) | (keys[starts] == split), sizes)
                if large.any():
                    yield _key_batch(split_keys(keys[large], values[large], level), values[large])
                split = keys[-1] if large[-1] else None
                last -= int(large[:last].sum())
                keys, values = keys[~large], values[~large]
            yield _link_batch(_links_in_sorted(keys[:last], values[:last], distance))
            keys, values = keys[last:], values[last:]
        yield _link_batch(_links_in_sorted(keys, values, distance))

    return compare


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    none = pa.nulls(len(ends), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1]), none], ["left", "right", "key"])


def _key_batch(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    members = pa.array(np.repeat(values, keys.shape[1]))
    return pa.RecordBatch.from_arrays([members, pa.nulls(len(members), pa.int64()), pa.array(keys.ravel())], ["left", "right", "key"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int = MAX_DISTANCE, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in ``max_distance`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable by links.  A
    null text counts as empty; texts without words share the fingerprint 0.
    Copies share a fingerprint, so only distinct fingerprints are compared.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(item, shingle_words) for item in texts.to_pylist()], pa.int64())

    marked = stage(
        docs.select(
            F.col(doc_id).alias("doc_id"), fingerprints(whole_text(text).cast("binary")).alias("fingerprint")
        ),
        "fingerprints",
    )
    first = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(first.select("fingerprint"), max_distance), "left", "right")
    members = groups.select(F.col("node").alias("fingerprint"), "component")
    members = members.union(groups.select("component", "component").distinct())
    linked = first.join(members, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    known = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return marked.join(stage(known, "fingerprint-groups"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
