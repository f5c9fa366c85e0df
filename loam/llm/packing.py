"""Best-fit packing of tokenized documents into training sequences of a fixed length.

Each task packs its own documents online. It keeps a bounded number of open
sequences in a bitset keyed by free space: the lowest set bit at or above a
piece's length is the tightest sequence that takes it, and the lowest set bit of
all is the fullest sequence, which closes first when too many are open.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loam.llm.texts import RecentCache, raw

PIECES = "doc_id long, piece int, start long, length long, tokens binary, sequence_id long, offset long"


def _plain(word: bytes) -> tuple[bytes, bytes]:
    """A word in the form that it shares with most others, and the comma or full stop after it.

    The vocabulary splits both off a letter or digit and ignores case. Only ASCII
    words change case here, since other letters can change length with it.
    """
    mark = word[-1:]
    if mark in (b",", b".") and len(word) > 1:
        last = word[:-1].decode("utf-8", "replace")[-1]
        if last.isalnum() and len(last.lower()) == 1:
            word = word[:-1]
        else:
            mark = b""
    else:
        mark = b""
    return word.lower() if word.isascii() else word, mark


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The vocabulary's pattern never matches across white space, so the ids of a
    text are those of its white-space separated words. Each distinct word goes
    through the tokenizer once, as long as it stays in the bounded cache.
    """

    def __init__(self, definition: str, cached_words: int = 1 << 20) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._cache = RecentCache(cached_words)
        (self._separator,) = self._tokenize(b"\0")

    def encode(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.split()
        try:
            return b"".join([self._cache.known[w] for w in words])
        except KeyError:
            self._cache.make_room()
        parts = {w: _plain(w) for w in self._cache.missing(words)}
        stems = self._cache.missing(p for both in parts.values() for p in both)
        self._learn([s for s in stems if b"\0" not in s])
        known = self._cache.known
        known.update((s, self._tokenize(s).tobytes()) for s in stems if b"\0" in s)
        known.update((word, known[stem] + known[mark]) for word, (stem, mark) in parts.items())
        return b"".join([known[w] for w in words])

    def _tokenize(self, text: bytes) -> np.ndarray:
        return np.array(self._tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4")

    def _learn(self, words: list[bytes]) -> None:
        """Tokenize many words in one call, told apart by the single token of a character that none of them has."""
        for some in (words[i:i + 5000] for i in range(0, len(words), 5000)):
            ids = self._tokenize(b" \0 ".join([*some, b""]))
            ends = np.flatnonzero(ids == self._separator) * 4
            starts, content = np.r_[0, ends[:-1] + 4], ids.tobytes()
            self._cache.known.update((w, content[s:e]) for w, s, e in zip(some, starts.tolist(), ends.tolist(), strict=True))


@lru_cache(maxsize=2)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks find its words known."""
    return WordTokenizer(definition)


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, size: int, max_open: int, first_id: int) -> None:
        self._size, self._max_open, self._next = size, max_open, first_id
        self._by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._bits = self._open = 0

    def _take(self, free: int) -> int:
        sequence = self._by_free[free].pop()
        self._open -= 1
        if not self._by_free[free]:
            self._bits &= ~(1 << free)
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's offset there."""
        fitting = self._bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence, self._next = self._size, self._next, self._next + 1
        if left := free - length:
            if self._open == self._max_open:
                self._take((self._bits & -self._bits).bit_length() - 1)
            self._by_free[left].append(sequence)
            self._bits |= 1 << left
            self._open += 1
        return sequence, self._size - free


def _packer(definition: str, size: int, max_open: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(definition)
        bins = OpenSequences(size, max_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                pieces = []
                for row, text in enumerate(raw(part.column(1))):
                    ids = tokenizer.encode(text) + end
                    pieces += [(row, i, ids[s:s + 4 * size]) for i, s in enumerate(range(0, len(ids), 4 * size))]
                pieces.sort(key=lambda p: -len(p[2]))  # longest first, which leaves less space unused
                placed = [bins.place(len(p[2]) // 4) for p in pieces]
                number = np.array([p[1] for p in pieces], "i8")
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array([p[0] for p in pieces])),
                    pa.array(number.astype("i4")), pa.array(number * size),
                    pa.array([len(p[2]) // 4 for p in pieces], pa.int64()), pa.array([p[2] for p in pieces], pa.binary()),
                    pa.array([s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64()),
                ], ["doc_id", "piece", "start", "length", "tokens", "sequence_id", "offset"])
    return pack


def pack_documents(docs: DataFrame, tokenizer_json: str, *, size: int = 2048, max_open: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer_json`` is the content of a
    tokenizer definition. Every text is followed by ``end_id``. Documents longer
    than ``size`` are cut into pieces of ``size`` tokens and a shorter last one.

    The result has a row per piece: ``doc_id``, ``piece`` from 0, ``start`` and
    ``length`` in tokens, ``tokens`` as little-endian unsigned 32-bit ids,
    ``sequence_id`` and the piece's ``offset`` there. A sequence has no gaps
    from offset 0 on, and its pieces come from one task. ``sequence_id`` is
    unique but not dense.

    A null or empty text is ``end_id`` alone. Repeated rows are packed as often
    as they occur, a null ``doc_id`` stays null, and other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_packer(tokenizer_json, size, max_open, end_id), PIECES)
