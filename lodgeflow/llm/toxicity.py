"""Toxic text, by a linear classifier over character n-grams.

A document's features are the distinct n-grams inside its words, word borders
included.  Each is scaled by its naive Bayes log-count ratio, how much more
often toxic than other training texts hold it, and a logistic model is fitted on
the scaled features.  N-grams that are rare, or about as frequent in both
classes, would be scaled to almost nothing and are left out; so ordinary prose
adds next to nothing to a score, however long it is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.caching import Memo
from lodgeflow.llm.staging import whole_text

NGRAM_LENGTHS = (3, 4, 5, 6)

# Most labelled rows a model is fitted on; beyond it an even sample by id is taken.
MAX_TRAINING_ROWS = 8_000

# Log-odds of every text when there is nothing to learn from.
UNTRAINED_BIAS = -1.0

_MODEL_SCHEMA = "ngrams binary, weights binary, bias double"


def word_ngrams(word: str) -> set[int]:
    """Hashes of the n-grams in a word, with a space at either end."""
    padded = f" {word} "
    return {
        crc32(padded[at : at + size].encode("utf-8", "replace"))
        for size in NGRAM_LENGTHS
        for at in range(len(padded) - size + 1)
    }


def text_words(text: str) -> set[str]:
    return set(text.lower().split())


@dataclass(frozen=True)
class Model:
    """Weights of the n-grams that matter, by hash, and the score of a text without any."""

    weights: dict[int, float]
    bias: float
    max_words: int = 150_000

    def __post_init__(self) -> None:
        known = self.weights.keys()
        object.__setattr__(self, "_telling", Memo(lambda word: tuple(word_ngrams(word) & known), self.max_words))

    def __reduce__(self):
        return Model, (self.weights, self.bias, self.max_words)

    def score(self, text: str) -> float:
        """The probability that a whole text is toxic."""
        found = set().union(*map(self._telling.__getitem__, text_words(text)))
        margin = self.bias + math.fsum(map(self.weights.__getitem__, found))
        return 1 / (1 + math.exp(-max(min(margin, 500.0), -500.0)))


def _row_counts(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every hash in ascending order, and how many rows hold it."""
    hashes = np.concatenate([*rows, np.empty(0, np.uint32)])
    hashes.sort()
    starts = np.nonzero(np.diff(hashes, prepend=np.uint32(0)))[0]
    if len(hashes) and hashes[0] == 0:
        starts = np.insert(starts, 0, 0)
    return hashes[starts], np.diff(np.append(starts, len(hashes)))


def fit(
    rows: list[np.ndarray], toxic: np.ndarray, least_rows: int = 8, least_ratio: float = 1.0,
    penalty: float = 1e-4, toxic_weight: float = 2.0, steps: int = 300,
) -> tuple[np.ndarray, np.ndarray, float]:
    """N-gram hashes, their weights and the bias, from each row's distinct hashes and its label."""
    ngrams, held = _row_counts(rows)
    held_toxic = np.zeros(len(ngrams))
    found, counts = _row_counts([row for row, mark in zip(rows, toxic) if mark])
    held_toxic[np.searchsorted(ngrams, found)] = counts
    ratio = np.log((held_toxic + 1) / (toxic.sum() + 2)) - np.log(
        (held - held_toxic + 1) / (len(rows) - toxic.sum() + 2)
    )
    kept = (held >= least_rows) & (np.abs(ratio) >= least_ratio)
    ngrams, ratio = ngrams[kept], ratio[kept]
    columns = [np.nonzero(np.isin(ngrams, row))[0] for row in rows]
    row = np.repeat(np.arange(len(rows)), list(map(len, columns)))
    column = np.concatenate([*columns, np.empty(0, np.int64)])
    value = ratio[column]
    share = np.where(toxic, toxic_weight, 1.0)
    share /= max(share.sum(), 1.0)

    def margins(weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(row, weights[column] * value, len(rows)) + bias

    def gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, errors[row] * value, len(ratio))

    # The largest curvature, by power iteration, bounds the step of accelerated gradient descent.
    probe, curvature = np.ones(len(ratio)), 0.0
    for _ in range(10):
        probe = gradient(margins(probe, 0.0) * share)
        curvature = float(np.linalg.norm(probe))
        probe = probe / (curvature or 1.0)
    rate = 1 / (0.25 * curvature + penalty + 0.25)
    weights, ahead, momentum = np.zeros(len(ratio)), np.zeros(len(ratio)), 1.0
    bias = bias_ahead = 0.0
    for _ in range(steps):
        errors = (1 / (1 + np.exp(-np.clip(margins(ahead, bias_ahead), -500, 500))) - toxic) * share
        moved = ahead - rate * (gradient(errors) + penalty * ahead)
        moved_bias = bias_ahead - rate * float(errors.sum())
        following = (1 + math.sqrt(1 + 4 * momentum * momentum)) / 2
        pull = (momentum - 1) / following
        ahead, bias_ahead = moved + pull * (moved - weights), moved_bias + pull * (moved_bias - bias)
        weights, bias, momentum = moved, moved_bias, following
    return ngrams, weights * ratio, bias


def even_sample(rows: DataFrame, max_rows: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``max_rows`` rows by a hash of their id, so that copies of a text are thinned like all others."""
    share = max_rows / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) < int(share * (1 << 20)))


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """A model of the rows whose label is 0 or 1.

    Texts become n-gram hashes where they lie; one task fits the model on those
    of about ``max_rows`` rows.  Without labelled rows nothing speaks against a
    text, and all score the same, below one half.
    """
    usable = labelled.where(F.col(toxic).isin(0, 1))

    @F.arrow_udf("binary")
    def hashes(texts: pa.Array) -> pa.Array:
        known = Memo(lambda word: np.fromiter(word_ngrams(word), np.uint32).tobytes(), 50_000)
        found = (b"".join(map(known.__getitem__, text_words(item))) for item in texts.to_pylist())
        return pa.array([np.unique(np.frombuffer(ngrams, np.uint32)).tobytes() for ngrams in found], pa.binary())

    def fitted(batches):
        rows, marks = [], []
        for batch in batches:
            rows += [np.frombuffer(item, np.uint32) for item in batch.column(0).to_pylist()]
            marks += batch.column(1).to_pylist()
        if not rows:
            return
        ngrams, weights, bias = fit(rows, np.array(marks, np.float64))
        yield pa.RecordBatch.from_pydict({"ngrams": [ngrams.tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    sample = even_sample(usable, max_rows).select(
        hashes(whole_text(text)).alias("ngrams"), F.col(toxic).cast("double").alias("toxic")
    )
    row = sample.repartition(1).mapInArrow(fitted, _MODEL_SCHEMA).first()
    if row is None:
        return Model({}, UNTRAINED_BIAS)
    ngrams, weights = np.frombuffer(row["ngrams"], np.uint32), np.frombuffer(row["weights"], np.float64)
    return Model(dict(zip(ngrams.tolist(), weights.tolist())), row["bias"])


def score_documents(df: DataFrame, model: Model, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``df`` with the probability that each whole text is toxic; a null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(map(shared.value.score, texts.to_pylist()), pa.float64(), size=len(texts))

    return df.withColumn(score, scores(whole_text(text)))
