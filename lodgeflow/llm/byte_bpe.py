"""Byte-level BPE as a finite-state transducer, with streaming decoding.

A sequence of tokens is the BPE encoding of its bytes exactly when every two
neighbours are the encoding of the bytes they cover together.  That condition
is local, so a finite transducer can guess where tokens end while it reads
bytes.  :class:`TokenTransducer` determinises it lazily: a state holds every
guess that may still come true, as the token before it and the place reached in
the tree of tokens.  No guess looks back further than the longest token, so
tokens are emitted after a bounded lookahead.  States and transitions are built
when a text first needs them and are thrown away when there are too many, so
memory stays bounded whatever the corpus holds.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.caching import Memo, no_cycle_search
from lodgeflow.llm.staging import whole_text

# The split pattern published with the rank files; white space is the Unicode
# property, as in the library that reads these files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# Western letters, then signs other than the apostrophe, as most words are: the split pattern makes
# one match of each part.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# A space with white space before and after it (or at the end) may stand inside
# a match of the split pattern; at every other space a new match begins.
_SPACE_INSIDE_MATCH = re.compile(r"\s (?:\s|\Z)")

_ROOT = 0
_START = 0

# A transition packs the next state above the last token's id.
_TOKEN_BITS = 32
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1

# Bytes of a long piece read between two looks at which tokens are settled.
_BLOCK_BYTES = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenTransducer:
    """Encodes one piece of text at a time; see the module's description."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks = ranks
        self.max_states = max_states
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._children: dict[int, int] = {}
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = _ROOT
            for byte in token:
                child = self._children.get(node << 8 | byte)
                if child is None:
                    child = len(self._token_at)
                    self._token_at.append(None)
                    self._children[node << 8 | byte] = child
                node = child
            self._token_at[node] = rank
        self._inner = {child >> 8 for child in self._children}
        self._packed = {rank: rank.to_bytes(4, "little") for rank in self._bytes}
        self._lengths = {self._packed[rank]: len(token) for token, rank in ranks.items()}
        self._ends: dict[int, tuple[list, list] | None] = {}
        self._pairs: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((-1, _ROOT),)
        self._states = [start]
        self._numbers = {start: _START}
        self._steps: dict[int, int] = {}

    def _edges(self, token: int) -> tuple[list, list] | None:
        """How merging builds a token, seen from its two ends.

        For each end: the parts that stand there in turn, each with the rank of
        the merge that takes it up.  None if merging its bytes gives other tokens.
        """
        known = self._ends.get(token, 0)
        if known != 0:
            return known
        never = len(self.ranks)
        text = self._bytes[token]
        parts = [text[i : i + 1] for i in range(len(text))]
        first, last = [], []
        while len(parts) > 1:
            merged = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            best = min(merged)
            if best == never:
                break
            at = merged.index(best)
            if at == 0:
                first.append((parts[0], best))
            if at == len(parts) - 2:
                last.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = (text, never)
        self._ends[token] = ends = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return ends

    def _follows(self, left: int, right: int) -> bool:
        """Whether ``right`` may stand after ``left`` (-1: at the start) in an encoding.

        It may unless, while both are being merged, the parts that meet between
        them merge before either is taken up on its own side.
        """
        if len(self._pairs) >= 4 * self.max_states:
            self._pairs.clear()
        known = self._pairs[left << _TOKEN_BITS | right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        after = self._edges(right)
        if left < 0 or after is None:
            return after is not None
        tails, heads, i, j = self._edges(left)[1], after[0], 0, 0
        never = len(self.ranks)
        while True:
            (tail, tail_until), (head, head_until) = tails[i], heads[j]
            across = self.ranks.get(tail + head, never)
            if across < tail_until and across <= head_until and across != never:
                return False
            if tail_until == head_until == never:
                return True
            if tail_until <= head_until:
                i += 1
            else:
                j += 1

    def _advance(self, state: int, byte: int) -> int:
        """The transition from ``state`` on ``byte``: the next state and the last token of the
        encoding up to this byte."""
        closing, target = -1, []
        for guess in self._states[state]:
            last, node = guess
            child = self._children.get(node << 8 | byte)
            if child is None:
                continue
            token = self._token_at[child]
            if token is not None and closing < 0:  # only one guess comes true here
                follows = self._pairs.get(last << _TOKEN_BITS | token)
                if self._follows(last, token) if follows is None else follows:
                    closing = token
            if child in self._inner:
                target.append((last, child))
        target.append((closing, _ROOT))
        step = self._steps[state << 8 | byte] = self._number(tuple(target)) << _TOKEN_BITS | closing
        return step

    def _number(self, guesses: tuple[tuple[int, int], ...]) -> int:
        number = self._numbers.get(guesses)
        if number is None:
            number = self._numbers[guesses] = len(self._states)
            self._states.append(guesses)
        return number

    def _settle(self, steps: list[int]) -> bytes:
        """Packed tokens of the bytes read, given the transition taken on each of them."""
        tokens, at = [], len(steps)
        while at:
            token = self._packed[steps[at - 1] & _TOKEN_MASK]
            tokens.append(token)
            at -= self._lengths[token]
        return b"".join(reversed(tokens))

    def encode(self, piece: bytes) -> bytes:
        """Packed ids of one piece: a single token where the vocabulary holds the whole piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return self._packed[whole]
        known, state, taken, out = self._steps.get, _START, [], []
        for block in range(0, len(piece), _BLOCK_BYTES):
            for byte in piece[block : block + _BLOCK_BYTES]:
                step = known(state << 8 | byte)
                if step is None:
                    step = self._advance(state, byte)
                taken.append(step)
                state = step >> _TOKEN_BITS
            if len(self._states[state]) == 1:  # no other guess is left
                out.append(self._settle(taken))
                taken = []
            if len(self._states) > self.max_states:
                guesses = self._states[state]
                self._forget()
                known, state = self._steps.get, self._number(guesses)
        out.append(self._settle(taken))
        return b"".join(out)


class ByteBpe:
    """Encoder and decoder for one vocabulary.

    Only the ranks travel to executors.  The transducer and the tables of known
    words and decoding steps grow in each Python worker, within fixed limits.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, max_words: int = 500_000):
        self.ranks, self.pattern, self.max_words = ranks, pattern, max_words
        self._transducer = TokenTransducer(ranks)
        self._split = regex.compile(pattern).findall
        self._matches = Memo(lambda match: self._transducer.encode(match.encode()), max_words)
        self._after_space = Memo(self._encode_after_space, max_words)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._decoding: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern, self.max_words)

    def _encode_matches(self, text: str) -> bytes:
        return b"".join(map(self._matches.__getitem__, self._split(text)))

    def _encode_after_space(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            line, end, rest = word.partition("\n")
            if line and rest and not (line[-1].isspace() or rest[0].isspace()):  # a lone line end matches by itself
                return self._after_space[line] + self._matches[end] + self._encode_matches(rest)
            return self._encode_matches(" " + word)
        letters, signs = plain.groups()
        if signs:
            return self._after_space[letters] + self._matches[signs]
        return self._transducer.encode(b" " + word.encode())

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if _SPACE_INSIDE_MATCH.search(text):
            return self._encode_matches(text)
        first, *words = text.split(" ")
        return self._encode_matches(first) + b"".join(map(self._after_space.__getitem__, words))

    def _decoding_step(self, open_bytes: bytes, token: int) -> tuple[str, bytes]:
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        decoder.setstate((open_bytes, 0))
        text = decoder.decode(self._tokens[token])
        return text, decoder.getstate()[0]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids, one token at a time.

        The state between tokens is the unfinished UTF-8 character, of at most
        three bytes; a malformed or unfinished one becomes U+FFFD.
        """
        tokens = array("I", ids)
        open_bytes, out = b"", []
        steps = self._decoding[b""]
        for token in tokens:
            step = steps.get(token)
            if step is None:
                step = steps[token] = self._decoding_step(open_bytes, token)
            out.append(step[0])
            if step[1] != open_bytes:
                open_bytes = step[1]
                steps = self._decoding.setdefault(open_bytes, {})
        if open_bytes:
            out.append("�")
        return "".join(out)


def encode_documents(df: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the ids of each whole text as packed binary in the column ``ids``.

    A null text is encoded as the empty one, to no ids.  A column already named
    ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        with no_cycle_search():
            return pa.array(map(shared.value.encode, texts.to_pylist()), pa.binary(), size=len(texts))

    return df.withColumn(ids, encode(whole_text(text)))


def decode_documents(df: DataFrame, bpe: ByteBpe, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text that packed ids spell; null ids give a null text."""
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        with no_cycle_search():
            texts = (None if item is None else shared.value.decode(item) for item in packed.to_pylist())
            return pa.array(texts, pa.string(), size=len(packed))

    return df.withColumn(text, decode(ids))
