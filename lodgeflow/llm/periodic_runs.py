"""Stretches of a text that repeat themselves back to back, found by seeding and extending diagonals.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that holds at least two periods and ``MIN_WORDS`` words and
cannot be extended.  Shifted by ``q``, it matches itself over at least
``max(q, MIN_WORDS - q)`` words, so some k-gram of that guaranteed overlap occurs
twice, ``q`` words apart.  Lags are taken in bands, each with the k-gram length
its shortest lag guarantees: every pair of occurrences within the band is a seed
on the diagonal of its lag, and is extended both ways unless the diagonal is
already covered that far.

Two facts keep this near linear, also in texts that repeat one word for ever.
Only a k-gram that occurs twice can start a longer one that does, so ordinary
prose drops out after the first band.  And a k-gram that repeats within half its
length lies in a run known from an earlier band; such k-grams are no seeds, and
the few runs that consist of them alone lie where two runs of one period meet.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.staging import whole_text

MIN_WORDS = 12

# Texts are searched together up to this many bytes; a longer text is searched alone.
SLICE_BYTES = 8 << 20

_RESULT = pa.struct(
    [
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    both = (left ^ (right + _MIX + (left << np.uint64(6)) + (left >> np.uint64(2)))) * _MIX
    return both ^ (both >> np.uint64(31))


def _matching(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on (``step`` 1) or back (-1) equal those ``lag`` further on."""
    done, block = 0, 32
    while True:
        if step > 0:
            ahead = words[at + done + lag : at + done + lag + block]
            differ = words[at + done : at + done + len(ahead)] != ahead
        else:
            low = max(at - done - block + 1, 0)
            high = at - done + 1
            differ = (words[low:high] != words[low + lag : high + lag])[::-1]
        if not len(differ):
            return done
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done += len(differ)
        block *= 2


class _Diagonals:
    """Runs found so far, and how far the diagonal of each lag has been read."""

    def __init__(self, words: np.ndarray, min_words: int):
        self.words, self.min_words = words, min_words
        self.covered: dict[int, int] = defaultdict(int)
        self.runs: dict[tuple[int, int], int] = {}

    def extend(self, at: int, lag: int) -> None:
        if at < self.covered[lag]:
            return
        start = at - _matching(self.words, at, lag, -1) + 1
        end = at + _matching(self.words, at, lag, 1) + lag
        self.covered[lag] = end - lag
        if end - start >= max(self.min_words, 2 * lag):
            self.runs[start, end] = min(lag, self.runs.get((start, end), lag))

    def extend_all(self, at: np.ndarray, lags: np.ndarray) -> None:
        """Extend from seeds, of which only the first of neighbours on one diagonal is new."""
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(lags) != 0)
        for seed, lag in zip(at[new].tolist(), lags[new].tolist()):
            self.extend(seed, lag)

    def inside(self, at: np.ndarray, size: int, period: int) -> np.ndarray:
        """Whether the ``size`` words from each place lie in a known run of at most ``period``."""
        known = sorted(span for span, lag in self.runs.items() if lag <= period)
        if not known:
            return np.zeros(len(at), bool)
        starts, ends = np.array(known).T
        before = np.searchsorted(starts, at, side="right")
        return np.concatenate([[0], np.maximum.accumulate(ends)])[before] >= at + size


def _seeds(at: np.ndarray, grams: np.ndarray, least: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of occurrences of one k-gram that lie ``least`` to ``most`` words apart, as place and lag."""
    order = np.argsort(grams, kind="stable")
    at, grams = at[order], grams[order]
    first, step = np.arange(len(at)), 1
    while True:
        first = first[first + step < len(at)]
        lags = at[first + step] - at[first]
        near = (grams[first + step] == grams[first]) & (lags <= most)
        first, lags = first[near], lags[near]
        if not len(first):
            return
        yield at[first[lags >= least]], lags[lags >= least]
        step += 1


def _meeting_runs(found: _Diagonals) -> None:
    """Extend the diagonals between runs of one period of which the second starts where the first ends."""
    by_period, seeds = defaultdict(list), []
    for (start, end), period in found.runs.items():
        by_period[period].append((start, end))
    for period, spans in by_period.items():
        spans.sort()
        for (a, b), (c, d) in zip(spans, spans[1:]):
            most = min(b - a, d - c, (d - a) // 2)
            if c > b or most < 2 * period:
                continue
            twice = found.words[a : a + 2 * period].tobytes()
            root, size, phase = found.words[c : c + period].tobytes(), found.words.itemsize, -1
            while (phase := twice.find(root, phase + 1)) % size:
                if phase < 0:
                    break
            if phase < 0:
                continue
            for lag in range((c - a - phase // size) % period + 2 * period, most + 1, period):
                seeds.append((max(a, c - lag), lag))
    if seeds:
        found.covered.clear()
        found.extend_all(*np.array(seeds).T)


def find_runs(words: np.ndarray, texts: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs as (start, period, length), in that order.

    ``words`` numbers the distinct words; places that end a text hold numbers
    used nowhere else, also the last one.  ``texts`` numbers each place's text.
    """
    found = _Diagonals(words, min_words)
    size = min_words // 2
    at = np.arange(max(len(words) - size + 1, 0))
    grams = np.zeros(len(words), np.uint64)
    grams[at] = texts[at].astype(np.uint64) * _MIX
    for step in range(size):
        grams[at] = _mixed(grams[at], words[at + step].astype(np.uint64))
    least, most = 1, min_words - 1
    while len(at):
        order = np.argsort(grams[at], kind="stable")
        same = np.diff(grams[at][order]) == 0
        again = np.zeros(len(at), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        at = at[again]
        seeds = at if least == 1 else at[~found.inside(at, size, size // 2)]
        pairs = list(_seeds(seeds, grams[seeds], least, most))
        if pairs:
            found.extend_all(*map(np.concatenate, zip(*pairs)))
        # A k-gram of the next band starts with one of this band, and ends with another.
        longer = min_words if least == 1 else 2 * size
        repeated = np.zeros(len(words) + longer, bool)
        repeated[at] = True
        at = at[repeated[at + longer - size]]
        grams[at] = _mixed(grams[at], grams[at + longer - size])
        size, least, most = longer, longer, 2 * longer - 1
    _meeting_runs(found)
    return sorted((start, period, end - start) for (start, end), period in found.runs.items())


def _search(texts: pa.Array, min_words: int) -> pa.Array:
    """Runs and collapsed text of each text of a slice."""
    split = pc.ascii_split_whitespace(texts)
    words, owners = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, owners = words.filter(real), owners[real.to_numpy(zero_copy_only=False)]
    counts = np.bincount(owners, minlength=len(texts))
    firsts = np.concatenate([[0], np.cumsum(counts)])
    # Every text is followed by a number of its own, so that no match leaves it.
    numbers = np.empty(len(words) + len(texts), np.int64)
    places = np.arange(len(words)) + owners
    numbers[places] = words.dictionary_encode().indices.to_numpy()
    ends = firsts[1:] + np.arange(len(texts))
    numbers[ends] = -1 - np.arange(len(texts))
    runs = [[] for _ in range(len(texts))]
    change = np.zeros(len(words) + 1, np.int64)
    for start, period, length in find_runs(numbers, np.repeat(np.arange(len(texts)), counts + 1), min_words):
        text = int(np.searchsorted(ends, start))
        start -= text
        runs[text].append({"start": start - int(firsts[text]), "period": period, "length": length})
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners[kept], minlength=len(texts)))])
    lines = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(kept)))
    return pa.StructArray.from_arrays(
        [pa.array(runs, _RESULT.field("runs").type), pc.binary_join(lines, " ")],
        fields=list(_RESULT),
    )


def collapse_runs(df: DataFrame, text: str | Column = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` with each text's runs and the text without their repetitions.

    Words are what white space (space, tab, line ends) separates, numbered from
    0.  The column ``runs`` lists (start, period, length) by start, then period;
    ``collapsed`` joins the words by single spaces, without those that any run
    repeats after its first period.  Null and blank texts have no runs and
    collapse to the empty text.  Every row is searched by itself, whole, so
    repeated rows and ids need no care; columns with these two names are replaced.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, period: long, length: long>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        parts, start = [], 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")), start + 1)
            parts.append(_search(texts[start:end], min_words))
            start = end
        return pa.concat_arrays(parts) if parts else pa.array([], _RESULT)

    found = df.withColumn("runs", search(whole_text(text)))
    return found.withColumns({"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")})
