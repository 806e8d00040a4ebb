"""Runs found by seeding and extending, against comparing every word with every later one; texts are made up."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest

from lodgeflow.llm import jobs, periodic_runs


def runs_by_every_lag(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at + lag - start >= max(12, 2 * lag):
                found.setdefault((start, at + lag), lag)
            at += at == start
    return sorted((start, period, end - start) for (start, end), period in found.items())


def repetitive_words(chance: random.Random) -> list[str]:
    shape, size = chance.random(), chance.randint(0, 150)
    if shape < 0.3:
        return chance.choices("ab", k=size)
    if shape < 0.6:
        words = []
        while len(words) < size:
            words += chance.choices("abc", k=chance.randint(1, 9)) * chance.randint(1, 12)
        return words * chance.randint(1, 2)
    if shape < 0.8:  # each word string of this kind is the two before it, joined: runs overlap at every scale
        one, two = ["a"], ["b", "a"]
        while len(two) < size:
            one, two = two, two + one
        return two
    return ["b"] + (["a", "b"] * chance.randint(3, 20) + ["a"]) * chance.randint(2, 4) + chance.choices("abc", k=3)


@pytest.mark.parametrize("seed", range(3))
def test_all_runs_of_repetitive_texts(spark, seed):
    chance = random.Random(seed)
    texts = [repetitive_words(chance) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(map(" ".join, texts))), "doc_id long, text string")
    for row in periodic_runs.collapse_runs(docs).collect():
        words = texts[row["doc_id"]]
        runs = runs_by_every_lag(words)
        assert [tuple(run) for run in row["runs"]] == runs
        repeated = {at for start, period, length in runs for at in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(word for at, word in enumerate(words) if at not in repeated)


def test_time_grows_with_the_text():
    def seconds(size: int) -> float:
        texts = pa.array([" ".join(["a"] * size), " ".join((["a"] * 1000 + ["b"]) * (size // 1000))])
        began = time.process_time()
        periodic_runs._search(texts, 12)
        return time.process_time() - began

    assert seconds(200_000) < 6 * seconds(50_000) + 1


def test_summaries_of_odd_rows(spark):
    rows = [(1, None), (1, None), (2, " \n\t "), (3, " x " * 12), (None, "a b " * 6 + "c"), (4, "a b " * 5)]
    docs = spark.createDataFrame([(n, text, "clash", "clash") for n, text in rows], "doc_id long, text string, runs string, _found string")
    found = {(r["doc_id"], r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in jobs.summarize_runs(docs).collect()}
    nothing = (0, None, None, None, None)
    assert found == {(1, *nothing), (2, *nothing), (3, 1, 0, 12, 1, 12000), (None, 1, 0, 12, 2, 6000), (4, *nothing)}
    assert jobs.summarize_runs(docs.limit(0)).count() == 0
    assert periodic_runs.collapse_runs(docs).columns == ["doc_id", "text", "runs", "_found", "collapsed"]
