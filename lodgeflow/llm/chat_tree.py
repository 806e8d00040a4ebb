"""Conversations formatted as prefix trees: turns that conversations share are emitted once.

Every turn gets a digest of the conversation up to and including it.  Sorting
conversations by these digests puts those that begin alike next to each other,
in depth-first order of their prefix tree, wherever the sort's partitions are
cut; a first turn that many conversations share therefore spreads over many
tasks.  One pass over the sorted turns lays out training sequences: it keeps the
path to the current turn and emits only turns that leave it.

A turn's tokens have position ids counted from the start of their conversation
and attend to themselves, causally, and to the intervals of the sequence that
hold the turns before them, so each conversation in a sequence is trained on as
if it stood alone.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.byte_bpe import SPLIT_PATTERN
from lodgeflow.llm.staging import whole_text

# Strings that structure a formatted conversation.  In a role or text they are escaped by a
# backslash after the bracket, one more than stands there already.
_CONTROL = r"/?(?:s>|INST\]|ROLE\])"
_TO_ESCAPE = re.compile(rf"([<\[])(?=\\*{_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*{_CONTROL})")

_TURN = re.compile(r"<s>\[INST\](?P<user>.*)\[/INST\]|<s>\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*)</s>|(?P<assistant>.*)</s>", re.DOTALL)

# Conversations that begin alike are sure to meet in the sort up to this turn.
KEY_TURNS = 64

# A sequence takes new conversations until it holds this many tokens.
SEQUENCE_TOKENS = 8192

_KEYED = "conv_id long, number int, role string, text string, prefix binary, last boolean, path binary"
_LAYOUT = (
    "sequence_id long, depth int, offset long, position long, length long, token_ids binary, "
    "loss_start long, loss_length long, attends array<struct<start: long, end: long>>, conv_id long"
)
_LAYOUT_ARROW = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("depth", pa.int32()),
        ("offset", pa.int64()),
        ("position", pa.int64()),
        ("length", pa.int64()),
        ("token_ids", pa.binary()),
        ("loss_start", pa.int64()),
        ("loss_length", pa.int64()),
        ("attends", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("conv_id", pa.int64()),
    ]
)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what stands after it."""
    if role == "user":
        return "<s>[INST]", escape(text), "[/INST]"
    if role == "assistant":
        return "", escape(text), "</s>"
    return f"<s>[ROLE]{escape(role)}[/ROLE]", escape(text), "</s>"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    found = _TURN.fullmatch(formatted)
    if found["user"] is not None:
        return "user", unescape(found["user"])
    if found["role"] is not None:
        return unescape(found["role"]), unescape(found["other"])
    return "assistant", unescape(found["assistant"])


class TurnTokenizer:
    """Byte-level BPE of formatted turns; control strings are ordinary text to the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._encoding = tiktoken.Encoding("turns", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __reduce__(self):
        return TurnTokenizer, (self.ranks,)

    def encode(self, text: str) -> array:
        return array("I", self._encoding.encode_ordinary(text))

    def decode(self, ids: bytes) -> str:
        return self._encoding.decode_bytes(array("I", ids)).decode()


def _batches(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 4 << 20, sized: int = 0) -> Iterator[pa.RecordBatch]:
    """Rows in record batches; the column ``sized`` holds most of their bytes."""

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[sized] or b"") + 100
        if size >= most_bytes:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 100):  # few at a time, as texts may be long
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 100).columns))


def _keyed_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns, numbered, each with the digest of its conversation so far and its conversation's sort key."""

    def keyed() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=itemgetter(0)):
            prefix, path, waiting, held = b"", [], [], None
            for number, (_, _, role, text) in enumerate(turns):
                content = f"{len(role)}:{role}{text}".encode()
                prefix = blake2b(prefix + content, digest_size=16).digest()
                if number < KEY_TURNS:
                    path.append(prefix[:4])
                elif number == KEY_TURNS:
                    key = b"".join(path)
                    yield from ((*row, False, key) for row in waiting)
                    waiting = []
                else:
                    yield (*held, False, key)
                held = (conv_id, number, role, text, prefix)
                if number < KEY_TURNS:
                    waiting.append(held)
            key = b"".join(path)
            if not waiting:
                yield (*held, True, key)
            for row in waiting:
                yield (*row, row is held, key)

    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("number", pa.int32()),
            ("role", pa.string()),
            ("text", pa.string()),
            ("prefix", pa.binary()),
            ("last", pa.bool_()),
            ("path", pa.binary()),
        ]
    )
    return _batches(keyed(), schema, sized=3)


class _Placed(NamedTuple):
    """A turn on the current path: where its tokens lie, and where those of the turns before it do."""

    prefix: bytes
    start: int
    end: int
    next_position: int
    attends: tuple[tuple[int, int], ...]

    def seen_after(self) -> tuple[tuple[int, int], ...]:
        """The intervals that a following turn attends to."""
        if self.attends and self.attends[-1][1] == self.start:
            return (*self.attends[:-1], (self.attends[-1][0], self.end))
        return (*self.attends, (self.start, self.end))


def _laid_out(turns: Iterator[tuple], tokenizer: TurnTokenizer, first_sequence: int, most_tokens: int) -> Iterator[tuple]:
    sequence, size, path = first_sequence, 0, []
    for conv_id, number, role, text, prefix, last, _ in turns:
        if number == 0 and size >= most_tokens:
            sequence, size, path = sequence + 1, 0, []
        if number >= len(path) or path[number].prefix != prefix:
            del path[number:]
            before, shown, after = map(tokenizer.encode, format_turn(role, text))
            ids = (before + shown + after).tobytes()
            length = len(ids) // 4
            position, attends = (path[-1].next_position, path[-1].seen_after()) if path else (0, ())
            loss = len(shown) if role == "assistant" else 0
            yield (
                sequence, number, size, position, length, ids, len(before), loss,
                [{"start": start, "end": end} for start, end in attends], None,
            )
            path.append(_Placed(prefix, size, size + length, position + length, attends))
            size += length
        if last:
            leaf = path[number]
            intervals = [{"start": start, "end": end} for start, end in leaf.seen_after()]
            yield sequence, number, None, None, leaf.next_position, None, None, None, intervals, conv_id


def format_conversations(df: DataFrame, ranks: dict[bytes, int], most_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Training sequences of all conversations in ``df`` (``conv_id``, ``turn``, ``role``, ``text``).

    Two kinds of rows, in the order of their sequence within each partition:

    * a turn: its packed ``token_ids``, the ``offset`` of the first in the
      sequence, the ``position`` id of the first, the ones that count for the
      loss (``loss_length`` from ``loss_start``) and the intervals of earlier
      tokens in the sequence that it ``attends`` to;
    * a conversation (``token_ids`` null): its ``conv_id``, the ``depth`` of its
      last turn, its ``length`` in tokens and the intervals that hold them.  It
      follows its last turn, before any turn that leaves its path.

    Turns are ordered by ``turn``, nulls first, then by role and text; a null
    role or text counts as empty.  Rows without a conversation's id form one
    conversation.  A turn shared by conversations of several sequences stands
    once in each of them; beyond ``KEY_TURNS`` turns, shared ones may repeat.
    Other columns are ignored.
    """
    shared = df.sparkSession.sparkContext.broadcast(TurnTokenizer(ranks))
    turns = df.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), whole_text("role").alias("role"), whole_text("text").alias("text"))
    keyed = (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_keyed_turns, _KEYED)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id", "number")
    )

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        return _batches(_laid_out(_rows(batches), shared.value, first, most_tokens), _LAYOUT_ARROW, sized=5)

    return keyed.mapInArrow(lay_out, _LAYOUT)


def fold_conversations(
    layout: DataFrame,
    ranks: dict[bytes, int],
    start: Any,
    add: Callable[[Any, str, str, str, str], Any],
    finish: Callable[[Any], tuple],
    columns: str,
) -> DataFrame:
    """One row for each conversation of a layout: its id, then what its turns fold to.

    ``add(state, role, text, learned, formatted)`` returns the state after a
    turn and leaves the one before as it is, since other conversations may go on
    from there; ``learned`` is the text under the loss mask.  ``finish`` gives
    the values of ``columns``.  Rows must come as ``format_conversations``
    returns them: a stored layout is first gathered by ``sequence_id``, with
    each sequence's rows in their stored order.
    """
    shared = layout.sparkSession.sparkContext.broadcast(TurnTokenizer(ranks))

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, path = shared.value, []
        names = ["conv_id", *(column.split()[0] for column in columns.split(", "))]
        for batch in batches:
            found = []
            for _, depth, _, _, _, ids, loss_start, loss_length, _, conv_id in _rows([batch]):
                if ids is None:
                    found.append((conv_id, *finish(path[depth])))
                    continue
                formatted = tokenizer.decode(ids)
                learned = unescape(tokenizer.decode(ids[4 * loss_start : 4 * (loss_start + loss_length)]))
                del path[depth:]
                path.append(add(path[-1] if path else start, *parse_turn(formatted), learned, formatted))
            if found:
                ids, *values = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, values)], names=names)

    return layout.mapInArrow(folded, f"conv_id long, {columns}")
