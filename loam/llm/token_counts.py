"""Token counts by a byte-level BPE vocabulary compiled into a finite-state transducer.

After each byte of a piece, BPE has one encoding of what was read. All that later
bytes can change depends on the open tokens: for each start of a longer token that
may still come, the token before it and the tokens counted there. These are the
states. A transition reads a byte and emits by how many tokens the encoding grows,
so a text's count is the sum of what its bytes emit. States are compiled when texts
first reach them.

Texts are cut into chunks that step through the transducer side by side. A chunk
maps the state it starts from to the one it ends in. From its first piece on that
map is constant, so a scan hands each chunk the end state of the one before, and
only the bytes before its first piece are read again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from loam.llm.texts import raw

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Code points above these planes are unassigned, private or marks that no text class holds.
_CLASSIFIED = 4 << 16
#: A transition is stored as one number: state, byte, next state and emitted tokens, of so many bits.
_STATE, _EMIT = 22, 9
_ZERO = 1 << _EMIT - 1
_EMPTY = 2**64 - 1
#: Spreads transitions over the table.
_MIX = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def character_kinds(definition: str) -> bytes:
    """The kind of each code point, as the tokenizer itself splits it from a letter, a number and a mark."""
    split = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
    kinds = np.full(_CLASSIFIED, SPACE, "u1")
    open_ = np.r_[0:0xD800, 0xE000:_CLASSIFIED]
    for kind, sample in ((LETTER, "a"), (OTHER, "!"), (NUMBER, "1")):
        joined = np.zeros(len(open_), bool)
        for first in range(0, len(open_), 1 << 12):
            some = open_[first:first + (1 << 12)]
            starts = np.zeros(3 * len(some), bool)
            starts[[at for _, (at, _) in split("".join(f"{sample}{chr(c)}\n" for c in some))]] = True
            joined[first:first + len(some)] = ~starts[1::3]
        kinds[open_[joined]] = kind
        open_ = open_[~joined]
    return kinds.tobytes()


def piece_starts(content: bytes, breaks: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """For each byte, whether a piece of text starts there that is encoded separately.

    ``breaks`` are positions of single bytes that separate texts. Pieces are runs
    of letters, of numbers and of marks, each with one space before it, common
    English contractions, and white space; the last of several white-space
    characters belongs to what follows.
    """
    data = np.frombuffer(content, "u1")
    text = content.decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), "u4")
    leads = np.flatnonzero((data & 0xC0) != 0x80) if len(points) < len(data) else np.arange(len(data))
    cuts = np.searchsorted(leads, breaks)
    kind = np.take(kinds, np.minimum(points, _CLASSIFIED - 1))
    kind[points >= _CLASSIFIED] = OTHER
    kind[cuts] = SPACE
    space = np.r_[kind == SPACE, True]
    before, here, after = space[:-2], space[1:-1], space[2:]
    starts = np.ones(len(points) + 3, bool)
    starts[1:len(points)] = np.where(here, ~before | ~after, np.where(before, points[:-1] != 32, kind[1:] != kind[:-1]))
    starts[cuts] = starts[cuts + 1] = True
    quotes = np.flatnonzero((points == 39) & starts[:len(points)])
    one, two = np.r_[points, 0, 0][quotes + 1], np.r_[points, 0, 0][quotes + 2]
    sizes = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for pair in ("re", "ve", "ll"):
        sizes[(one == ord(pair[0])) & (two == ord(pair[1]))] = 3
    quotes, sizes = quotes[sizes > 0], sizes[sizes > 0]
    starts[quotes + 1] = False
    starts[quotes + sizes] = True
    found = np.zeros(len(data), bool)
    found[leads[starts[:len(points)]]] = True
    return found


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for bytes in stored vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenTransducer:
    """Counts tokens with the definition of one byte-level BPE tokenizer; later texts find its states compiled."""

    def __init__(self, definition: str, kinds: bytes, max_states: int = 1 << 19) -> None:
        parsed, letters = json.loads(definition), _byte_letters()
        model, splitter = parsed["model"], parsed["pre_tokenizer"] or {}
        if (model["type"], splitter.get("type"), splitter.get("add_prefix_space"), parsed["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        added = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added)).encode()) if added else None
        self._ids = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items() if t not in added}
        pairs = [tuple(model["vocab"][t] for t in (m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        self._merges = {pair: rank for rank, pair in enumerate(pairs)}
        self._halves = dict(zip(merged, pairs, strict=True))
        self._rank = dict.fromkeys(self._ids.values(), -1) | {token: rank for rank, token in enumerate(merged)}
        self._open = {t[:n] for t in self._ids for n in range(1, len(t))}
        self._kinds = np.frombuffer(kinds, "u1")
        self._max_states = max_states
        self._forget()

    def _forget(self, but: tuple[bytes, bytes] | None = None) -> None:
        # a state lists the open tokens: what was read of each, the token before it, and the tokens counted there
        self._states, self._numbers = [], {}
        self._number([(b"", -1, 0)])
        self._table, self._filled, self._bits = np.full(1 << 16, _EMPTY, "u8"), 0, 16
        if but is not None:
            self._numbers.setdefault(but, len(self._states))
            self._states = list(self._numbers)

    def _number(self, state: list[tuple[bytes, int, int]]) -> int:
        """The number of a state, which is packed since there are many: each open token is the end of the longest."""
        packed = state[0][0], array("q", [(before + 1 << 8 | len(read)) << 8 | _ZERO // 2 + n for read, before, n in state]).tobytes()
        number = self._numbers.setdefault(packed, len(self._states))
        if number == len(self._states):
            self._states.append(packed)
        return number

    def _fits(self, left: int, right: int) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are.

        Taking back their merges, the latest first, shows each pair that once met
        between them. None may have had an earlier merge than the one taken back.
        """
        latest = len(self._merges)
        while self._merges.get((left, right), latest) >= latest:
            if self._rank[left] > self._rank[right]:
                latest, left = self._rank[left], self._halves[left][1]
            elif self._rank[right] < 0:
                return True
            else:  # of equal merges, the one further left comes first
                latest, right = self._rank[right] + 1, self._halves[right][0]
        return False

    def _compile(self, transition: int) -> int:
        """Add the transition from a state over a byte."""
        longest, entries = self._states[transition >> 8]
        byte, state = bytes([transition & 255]), []
        for entry in array("q", entries):
            size = entry >> 8 & 255
            state.append((longest[len(longest) - size:] + byte, (entry >> 16) - 1, (entry & 255) - _ZERO // 2))
        last, count = next((token, n + 1) for read, before, n in state
                           if (token := self._ids.get(read)) is not None and (before < 0 or self._fits(before, token)))
        after = self._number([*((read, before, n - count) for read, before, n in state if read in self._open), (b"", last, 0)])
        if 4 * self._filled >= len(self._table):
            entries = self._table[self._table != _EMPTY].tolist()
            self._bits += 2
            self._table = np.full(1 << self._bits, _EMPTY, "u8")
            for entry in entries:
                self._store(entry)
        self._filled += 1
        entry = (transition << _STATE | after) << _EMIT | count + _ZERO
        self._store(entry)
        return entry

    def _store(self, entry: int) -> None:
        at = self._slot(entry >> _STATE + _EMIT)
        while self._table.item(at) != _EMPTY:
            at = at + 1 & len(self._table) - 1
        self._table[at] = entry

    def _slot(self, transition: int) -> int:
        return (transition * _MIX & _EMPTY) >> 64 - self._bits

    def _find(self, transition: int) -> int:
        at = self._slot(transition)
        while (entry := self._table.item(at)) >> _STATE + _EMIT != transition:
            if entry == _EMPTY:
                return self._compile(transition)
            at = at + 1 & len(self._table) - 1
        return entry

    def _step(self, states: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one byte in each state: the next states and what is emitted."""
        transitions = states << np.uint64(8) | read
        found = self._table.take((transitions * np.uint64(_MIX)) >> np.uint64(64 - self._bits))
        elsewhere = np.flatnonzero(found >> np.uint64(_STATE + _EMIT) != transitions)
        if len(elsewhere):
            wanted, at = np.unique(transitions[elsewhere], return_inverse=True)
            found[elsewhere] = np.array([self._find(t) for t in wanted.tolist()], "u8")[at]
        return found >> np.uint64(_EMIT) & np.uint64((1 << _STATE) - 1), found & np.uint64((1 << _EMIT) - 1)

    def _follow(self, state: int, read: bytes) -> tuple[int, list[int]]:
        """Step one chunk alone: its end state and what each byte emits."""
        emitted = []
        for byte in read:
            entry = self._find(state << 8 | byte)
            state = entry >> _EMIT & (1 << _STATE) - 1
            emitted.append(entry & (1 << _EMIT) - 1)
        return state, emitted

    def _emitted(self, data: np.ndarray, starts: np.ndarray, state: int, width: int) -> tuple[np.ndarray, int]:
        """What each byte emits, and the last state, for a span that is entered in the given state."""
        chunks = -(-len(data) // width)
        padding = chunks * width - len(data)
        reads = np.pad(data, (0, padding)).reshape(chunks, width)
        begins = np.pad(starts, (0, padding)).reshape(chunks, width)
        columns, goes_on = np.ascontiguousarray(reads.T), np.ascontiguousarray(~begins.T)
        emitted, ends = np.empty((width, chunks), "i2"), np.zeros(chunks, "u8")
        for i in range(width):
            ends, emitted[i] = self._step(ends * goes_on[i], columns[i])
        emitted = np.ascontiguousarray(emitted.T)
        # what lies before a chunk's first piece goes on from the chunk before; a chunk without any has to wait for it
        heads = np.where(begins.any(axis=1), begins.argmax(axis=1), width)
        for chunk in np.flatnonzero(heads).tolist():
            entered = int(ends[chunk - 1]) if chunk else state
            end, emitted[chunk, :heads[chunk]] = self._follow(entered, reads[chunk, :heads[chunk]].tobytes())
            if heads[chunk] == width:
                ends[chunk] = end
        return emitted.reshape(-1)[:len(data)] - _ZERO, int(ends[-1])

    def emissions(self, data: np.ndarray, starts: np.ndarray, width: int = 1024, chunks: int = 2048) -> np.ndarray:
        """By how many tokens the encoding grows with each byte; pieces begin at ``starts``."""
        found, state, span = [np.zeros(0, "i2")], 0, width * chunks
        for first in range(0, len(data), span):
            if len(self._states) > self._max_states:
                self._forget(but=self._states[state])
                state = len(self._states) - 1
            emitted, state = self._emitted(data[first:first + span], starts[first:first + span], state, width)
            found.append(emitted)
        return np.concatenate(found)

    def count(self, texts: list[bytes]) -> np.ndarray:
        """The number of tokens of each text."""
        parts = [self._added.split(t) if self._added else [t] for t in texts]
        sizes = np.array([len(p) + 1 for some in parts for p in some])
        content = b"\0".join([p for some in parts for p in some]) + b"\0"
        breaks = np.cumsum(sizes) - 1
        emitted = self.emissions(np.frombuffer(content, "u1"), piece_starts(content, breaks, self._kinds))
        # each part ends in a break, which counts as one token: an added one, or none at the end of the text
        firsts = np.cumsum([0, *(sum(map(len, some)) + len(some) for some in parts[:-1])])
        return np.add.reduceat(emitted, firsts, dtype="i8") - 1


@lru_cache(maxsize=1)
def _transducer(definition: str, kinds: bytes) -> TokenTransducer:
    """One transducer per worker process, so that later tasks find its states compiled."""
    return TokenTransducer(definition, kinds)


def token_count(text: Column, definition: str, batch_bytes: int = 4 << 20) -> Column:
    """The number of tokens of each text, as the tokenizer with this JSON definition gives it.

    Added tokens that stand in a text count as one token, and none is put around
    it. A null or empty text has none. Texts are whole, however long; about
    ``batch_bytes`` of them are read at once, or one text if that is longer.
    """
    kinds = character_kinds(definition)

    @arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(definition, kinds)
        for batch in batches:
            texts, counts, first, size = raw(batch), [np.zeros(0, "i8")], 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= batch_bytes or i == len(texts):
                    counts.append(transducer.count(texts[first:i]))
                    first, size = i, 0
            yield pa.array(np.concatenate(counts))
    return counted.asNondeterministic()(text)
