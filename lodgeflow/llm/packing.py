"""Packing of tokenised documents into fixed windows, by minimum bin slack.

Documents are cut at the window length; what remains of them, less than a window
each, is gathered in a pool.  A window takes the longest piece left and the
multiset of other lengths that fills it closest to capacity.  Subset sums are
the bits of one integer: adding a length shifts it, and walking back through the
earlier integers gives how many pieces of each length the best sum takes.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.caching import Memo
from lodgeflow.llm.staging import whole_text

WINDOW = 4096

# Pieces a task holds before it fills windows, and how many it keeps for later ones.
POOL_MOST, POOL_LEAST = 4096, 2048

# Words of western letters and then signs, as most are: the split pattern makes one match of each part.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

# Byte-level vocabularies write a byte without a visible sign of its own as a letter from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_SIGNS = {byte: 0x100 + at for at, byte in enumerate(sorted(set(range(0x100)) - _VISIBLE))}


class WordTokenizer:
    """A vocabulary whose words never span white space, so known words need no second encoding.

    The vocabulary lower-cases, splits by its pattern and merges bytes.  Plain
    words go to the merging step as they are; all others take the whole way.
    """

    def __init__(self, vocabulary: str, max_words: int = 400_000):
        self.vocabulary, self.max_words = vocabulary, max_words
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self._merge = self._tokenizer.model.tokenize
        self._known = Memo(self._ids, max_words)

    def __reduce__(self):
        return WordTokenizer, (self.vocabulary, self.max_words)

    def _ids(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        letters, signs = plain.groups()
        if letters and signs:  # few signs end many words
            return self._ids(letters) + self._known[signs]
        part = word.lower()
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(_BYTE_SIGNS)
        return array("I", [token.id for token in self._merge(part)]).tobytes() if part else b""

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._known.__getitem__, text.replace("\n", " ").split(" ")))


@dataclass(frozen=True, slots=True)
class Piece:
    """A run of one document's packed ids: where it starts there, and the document's length."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            replace(self, ids=self.ids[: 4 * length]),
            replace(self, start=self.start + length, ids=self.ids[4 * length :]),
        )


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The multiset of available lengths whose sum comes closest to ``room``, never above it.

    ``lengths`` holds the keys of ``counts`` in ascending order.
    """
    sums, mask, layers = 1, (1 << room + 1) - 1, []
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        copies, some = min(counts[length], room // length), 1
        while copies:
            some = min(some, copies)
            layers.append((length, some, sums))
            sums |= sums << length * some & mask
            copies -= some
            some *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for length, some, before in reversed(layers):
        if not before >> total & 1:
            chosen += [length] * some
            total -= length * some
    return chosen


class Pool:
    """Pieces shorter than a window, by length."""

    def __init__(self, window: int):
        self.window = window
        self.pieces: dict[int, list[Piece]] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []
        self.size = 0

    def add(self, piece: Piece) -> None:
        length = len(piece)
        if length not in self.counts:
            insort(self.lengths, length)
            self.counts[length] = 0
        self.counts[length] += 1
        self.pieces[length].append(piece)
        self.size += 1

    def take(self, length: int) -> Piece:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.remove(length)
        self.size -= 1
        return self.pieces[length].pop()

    def fill(self) -> list[Piece]:
        """The pieces of the next window; only the pool's last window has room left.

        If no sum meets the window exactly, every piece left is longer than the
        gap, and the longest is cut to close it.
        """
        longest = self.take(self.lengths[-1])
        room = self.window - len(longest)
        chosen = [longest, *map(self.take, fullest(self.lengths, self.counts, room))]
        gap = self.window - sum(map(len, chosen))
        if gap and self.size:
            head, rest = self.take(self.lengths[-1]).cut(gap)
            chosen.append(head)
            self.add(rest)
        return chosen


def in_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces cut into sequences whose lengths are falling powers of two."""
    waiting, total = pieces[::-1], sum(map(len, pieces))
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            sequence.append(piece)
            room -= len(piece)
        yield sequence


def pack(documents: Iterator[tuple[int | None, bytes]], window: int = WINDOW) -> Iterator[list[Piece]]:
    """Sequences of pieces, from documents as (id, packed ids)."""
    pool = Pool(window)
    for doc_id, ids in documents:
        total = len(ids) // 4
        for start in range(0, total, window):
            piece = Piece(doc_id, start, ids[4 * start : 4 * (start + window)], total)
            if len(piece) == window:
                yield [piece]
            else:
                pool.add(piece)
        if pool.size >= POOL_MOST:
            while pool.size > POOL_LEAST:
                yield pool.fill()
    while pool.size:
        sequence = pool.fill()
        if sum(map(len, sequence)) == window:
            yield sequence
        else:
            yield from in_powers_of_two(sequence)


def pack_documents(
    df: DataFrame, tokenizer: WordTokenizer, end_id: int, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of every document's ids, with its place in a sequence.

    A document's ids are those of its whole text, empty for null, and then
    ``end_id``.  Every task tokenises and packs the documents of its own
    partition, one at a time, so nothing is shuffled and memory is bounded by the
    pool and the tokenizer's known words.  All sequences hold ``window`` ids,
    but for the last few of each task, whose lengths are powers of two.
    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    """
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("ids", pa.binary()),
            ("doc_tokens", pa.int64()),
            ("sequence_id", pa.int64()),
            ("offset", pa.int64()),
        ]
    )

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes]]:
        for batch in batches:
            for row, content in zip(*batch.columns):
                yield row.as_py(), shared.value.encode(content.as_py()) + end

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        first = TaskContext.get().partitionId() << 33
        for number, sequence in enumerate(pack(documents(batches), window)):
            offset = 0
            for piece in sequence:
                size = len(piece)
                rows.append((piece.doc_id, piece.start, size, piece.ids, piece.doc_tokens, first + number, offset))
                offset += size
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), schema.types)), schema=schema)

    return df.select(F.col(doc_id).cast("long"), whole_text(text).alias("text")).mapInArrow(
        placed,
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
