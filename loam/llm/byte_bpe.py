"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is the BPE encoding of its bytes exactly if each pair of
neighbours is what BPE makes of the pair's own bytes. A trie of the vocabulary,
with bytes mapped to Latin-1 characters, gives the longest token at a position. The encoder takes the longest compatible token and
steps back to shorter ones where none fits. Compatibility is remembered by pair.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from loam.llm.texts import RecentCache

#: How the published vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token ranks from a file of base64 tokens and their ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairEncoder:
    """Encodes and decodes with one rank table; safe to reuse for any number of texts."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cached_pieces: int = 3 << 17) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._longest_token = max(self._lengths.values(), default=0)
        self._longest = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._longest.add_word(token.decode("latin-1"), rank)
        self._prefix: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        self._pieces = RecentCache(cached_pieces)

    def _merge(self, content: bytes) -> list[int]:
        """Plain BPE of a few bytes: merge the neighbours of lowest rank until none can merge."""
        parts = [content[i:i + 1] for i in range(len(content))]
        while len(parts) > 1:
            rank, at = min((self._ranks.get(a + b, len(self._ranks) + 256), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if parts[at] + parts[at + 1] not in self._ranks:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self._ranks[p] for p in parts]

    def _fits(self, pair: int) -> bool:
        """Whether two neighbours, packed into one number, are what BPE makes of their bytes."""
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if len(self._compatible) >= 1 << 20:
            self._compatible.clear()
        fits = self._compatible[pair] = self._merge(self._bytes[left] + self._bytes[right]) == [left, right]
        return fits

    def _shorter(self, token: int) -> int:
        """The longest proper prefix of a token that is a token too, or -1."""
        content = self._bytes[token]
        found = next((self._ranks[p] for n in range(len(content) - 1, 0, -1) if (p := content[:n]) in self._ranks), -1)
        return self._prefix.setdefault(token, found)

    def _longest_at(self, piece: bytes, letters: str, at: int) -> int:
        """The longest token that starts at a position."""
        end = at + self._longest.longest_prefix(letters[at:at + self._longest_token])
        while (token := self._ranks.get(piece[at:end])) is None:  # the prefix of a token need not be one
            end -= 1
        return token

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one match of the split pattern."""
        if (whole := self._ranks.get(piece)) is not None:
            return [whole]
        letters, size, lengths = piece.decode("latin-1"), len(piece), self._lengths
        compatible, prefix = self._compatible.get, self._prefix.get
        tokens: list[int] = []
        closed: set[int] = set()  # positions from which nothing fits
        at, token = 0, self._longest_at(piece, letters, 0)
        while True:
            end = at + lengths[token]
            fits = end not in closed
            if fits and tokens and (fits := compatible(pair := tokens[-1] << 32 | token)) is None:
                fits = self._fits(pair)
            if fits:
                tokens.append(token)
                if end == size:
                    return tokens
                at, token = end, self._longest_at(piece, letters, end)
                continue
            if (shorter := prefix(token)) is None:
                shorter = self._shorter(token)
            while shorter < 0:  # give up this position and shorten the token before it
                closed.add(at)
                before = tokens.pop()
                at -= lengths[before]
                shorter = self._shorter(before)
            token = shorter

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers in the machine's byte order."""
        pieces = self._split(text)
        try:
            return b"".join([self._pieces.known[p] for p in pieces])
        except KeyError:
            self._pieces.make_room()
        new = self._pieces.missing(pieces)
        known = self._pieces.known
        known.update((p, array("i", self.encode_piece(p.encode())).tobytes()) for p in new)
        return b"".join([known[p] for p in pieces])

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids."""
        return b"".join([self._bytes[i] for i in ids])


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder per worker process, so that later tasks find its pieces known."""
    return BytePairEncoder(parse_ranks(rank_file))


def encode_column(text: Column, rank_file: bytes) -> Column:
    """The token ids of each text as an array, by the content of a rank file; a null or empty text has none.

    The column is marked as nondeterministic so that Spark encodes a text once
    even if several other columns use the ids.
    """
    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, ids, ends = _encoder(rank_file), array("i"), [0]
        for text in texts:
            ids.frombytes(encoder.encode(text.as_py() or ""))
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, "i4")))
    return encode.asNondeterministic()(text)


def decode_column(ids: Column, rank_file: bytes) -> Column:
    """The bytes of each array of token ids; null has none, and an id outside the vocabulary is an error."""
    @arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        values, ends = arrays.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *pc.fill_null(pc.list_value_length(arrays), 0).to_pylist()])
        return pa.array([_encoder(rank_file).decode(values[s:e].tolist()) for s, e in pairwise(ends.tolist())], pa.binary())
    return decode(ids)
