"""Language-model scores by a weighted backoff automaton.

Texts become chunks of word numbers. Chunks send the counts of their words, then of
their n-grams, and last what these take of each context's probability, to a table
that is split by key; there they are summed, and each chunk gets back the corpus
counts of its own words and n-grams. Thus no machine holds the vocabulary or the
model, and all n-grams from a fixed count on take part. What a chunk was told is kept
beside it, in the same buckets, so later steps read both without a shuffle.

From these, each chunk builds the part of the automaton that its texts pass through.
States are the contexts that the model knows. An arc reads a word, adds its
log-probability and leads to the longest context that ends there. Where a state has no
arc for a word, its failure arc adds the backoff weight and leads to the context
without its first word. All texts of a chunk are read together, once from left to
right, each with one current state.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import raw, stored_by
from loam.session import shuffles_removed

#: Stands for the end of a text; no word holds white space.
END = b"\n"
CHUNKS = "chunk long, doc_ids array<long>, learned array<boolean>, sizes array<int>, tokens binary, words binary, counts binary"


def _packed(numbers: np.ndarray) -> bytes:
    """An array as compressed bytes, those of equal weight together, which suits small and repeated numbers."""
    data = np.ascontiguousarray(numbers).view("u1").reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    found = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), "u1")
    return np.ascontiguousarray(found.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _to_chunks(chunk_bytes: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        ids, learned, sizes, tokens, read = [], [], [], [], 0
        index: defaultdict[bytes, int] = defaultdict(count().__next__)

        def close() -> pa.RecordBatch:
            all_tokens = np.concatenate(tokens)
            in_learned = np.repeat(np.array(learned, bool), sizes)
            counts = np.bincount(all_tokens[in_learned], minlength=len(index))
            words = np.array([xxhash.xxh3_64_intdigest(w) for w in index], "u8") & ~np.uint64(255)  # 56 bits tell words apart
            columns = [next(numbers)], [ids], [learned], [sizes], [_packed(all_tokens)], [_packed(words)], [_packed(counts)]
            kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), *(pa.binary(),) * 3)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                              ["chunk", "doc_ids", "learned", "sizes", "tokens", "words", "counts"])
        for batch in batches:
            for doc_id, text, learn in zip(batch.column(0).to_pylist(), raw(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(index.__getitem__, words), "i4", len(words)))
                ids.append(doc_id)
                learned.append(bool(learn))
                sizes.append(len(words))
                read += len(text)
                if read >= chunk_bytes:
                    yield close()
                    ids, learned, sizes, tokens, read = [], [], [], [], 0
                    index = defaultdict(count().__next__)
        if ids:
            yield close()
    return chunks


@dataclass
class Counts:
    """Corpus counts: all tokens, distinct words, and the frequent n-grams of each length.

    ``words`` holds the frequent words' hashes, and a word's position is its
    number. An n-gram is the number of its first n-1 words times the number of
    frequent words, plus its last word's number; ``grams`` has them in order for
    n from 2, with ``totals`` for n from 1. Words and n-grams can be those of one
    chunk only; their counts are always those of the corpus.
    """

    tokens: int
    distinct: int
    once: int
    twice: int
    words: np.ndarray
    grams: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)

    def word_probability(self, n: np.ndarray, discount: float = 0.75) -> np.ndarray:
        """The probability of words by their corpus counts, without context."""
        # absolute discounting; what it takes from known words is shared by as many unknown ones, plus one
        discount = self.once / (self.once + 2 * self.twice) if self.once and self.twice else discount
        left = discount * self.distinct / max(self.tokens, 1) if self.tokens else 1.0
        return np.where(n > 0, (n - discount) / max(self.tokens, 1), left / (self.distinct + 1))

    def probabilities(self, discount: float = 0.75) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length from 2: the n-grams' contexts, their numbers without the first word, and the last words' probabilities with and without it."""
        size = len(self.words)
        lower = self.word_probability(self.totals[0], discount)  # of each n-gram of the length before, given its own context
        shorter = np.full(size, -1)  # the number of each n-gram without its first word, one length down
        for n, grams in enumerate(self.grams):
            before, last = np.divmod(grams, size) if size else (grams, grams)
            # without its first word, an n-gram is the last word alone, or the gram that its shorter context leads to
            tail = last if n == 0 else find(self.grams[n - 1], shorter[before] * size + last)
            p = (self.totals[n + 1] - discount) / self.totals[n][before]
            yield before, tail, p, lower[tail]
            lower, shorter = p, tail


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in an ordered array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, at, -1)


def spent(counts: Counts, speaks: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """What the n-grams after each context take of its probability, and of that of the shorter context.

    ``speaks`` weighs the n-grams of each length.
    """
    return [np.stack([np.bincount(before, x if speaks is None else x * speaks[n], len(counts.totals[n])) for x in (p, low)], axis=1)
            for n, (before, _, p, low) in enumerate(counts.probabilities())]


def backoff_weights(sums: np.ndarray) -> np.ndarray:
    """The log-weight of falling back to the shorter context, by what ``spent`` gives for a context."""
    left = np.maximum(1 - sums, 1e-9)
    return np.log10(left[:, 0] / left[:, 1])


class Automaton:
    """States are the contexts of ``counts``, numbered by length; state 0 is the empty one.

    ``backoff`` has the contexts' backoff weights, if ``counts`` holds a part of the corpus's n-grams.
    """

    def __init__(self, counts: Counts, backoff: np.ndarray | None = None) -> None:
        self.size, self.order, self.word_probability = len(counts.words), len(counts.grams) + 1, counts.word_probability
        first = np.cumsum([1, *(len(t) for t in counts.totals)])  # the first state of each length
        levels = list(counts.probabilities())
        longest = len(levels) - 1
        self.arcs = np.concatenate([np.zeros(0, "i8"), *((first[n] + before) * self.size + grams % max(self.size, 1)
                                                        for n, ((before, *_), grams) in enumerate(zip(levels, counts.grams, strict=True)))])
        self.weights = np.concatenate([np.zeros(0), *(np.log10(p) for _, _, p, _ in levels)])
        # the longest n-grams are no states, so their arcs lead to them without the first word
        self.targets = np.concatenate([np.zeros(0, "i8"), *(first[n] + tail if n == longest else first[n + 1] + np.arange(len(tail))
                                                           for n, (_, tail, _, _) in enumerate(levels))])
        self.failure = np.concatenate([np.zeros(1 + self.size, "i8"), *(first[n] + tail for n, (_, tail, _, _) in enumerate(levels[:-1]))])
        if backoff is None:
            backoff = backoff_weights(np.concatenate([np.zeros((0, 2)), *spent(counts)]))
        self.backoff = np.r_[0.0, backoff]

    def read(self, states: np.ndarray, words: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: its log-probability and the next state.

        Words are given by number, or below zero if they are in no n-gram, and by
        their log-probability without context.
        """
        found, after, weight, open_ = alone.copy(), np.where(words >= 0, words + 1, 0), np.zeros(len(states)), np.flatnonzero(states)
        if self.order == 1:
            return found, np.zeros(len(states), "i8")
        while len(open_):
            here = states[open_]
            arc = np.where(words[open_] >= 0, find(self.arcs, here * self.size + words[open_]), -1)
            hit, known = open_[arc >= 0], arc[arc >= 0]
            found[hit], after[hit] = weight[hit] + self.weights[known], self.targets[known]
            here, open_ = here[arc < 0], open_[arc < 0]
            weight[open_] += self.backoff[here]
            states[open_] = self.failure[here]
            ended = states[open_] == 0
            found[open_[ended]] += weight[open_[ended]]
            open_ = open_[~ended]
        return found, after

    def follow(self, words: np.ndarray, alone: np.ndarray, starts: np.ndarray, stretch: int = 512) -> np.ndarray:
        """The log-probability of each token of the texts that begin at ``starts``.

        Long texts are read in stretches side by side. A state depends on the last
        ``order - 1`` words only, so each stretch starts that much earlier.
        """
        sizes = np.diff(np.r_[starts, len(words)])
        parts = -(-sizes // stretch)
        within = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * stretch
        begins, text = np.repeat(starts, parts) + within, np.repeat(starts, parts)
        ends = np.minimum(begins + stretch, text + np.repeat(sizes, parts))
        enters = np.maximum(begins - (self.order - 1), text)
        order = np.argsort(enters - ends, kind="stable")
        begins, ends, enters = begins[order], ends[order], enters[order]
        found, states, lengths = np.zeros(len(words)), np.zeros(len(begins), "i8"), ends - enters
        for i in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(-lengths, -i))
            at = enters[:active] + i
            score, states = self.read(states[:active], words[at], alone[at])
            own = at >= begins[:active]
            found[at[own]] = score[own]
        return found

    def score(self, words: list[int], alone: list[float]) -> float:
        """The log-probability of one text."""
        return float(self.follow(np.array(words, "i8"), np.array(alone, float), np.array([0])).sum()) if len(words) else 0.0


#: Sums by key: a chunk asks one part of the table for some of its keys, given by their distances, and adds its own values.
ASKED = "chunk long, part int, keys binary, added binary"
#: ``speaks`` has a bit per key, set for one of the chunks that share it, unless its sum is zero; ``seen`` has the part's tokens and its words by count.
TOLD = "chunk long, part int, sums binary, speaks binary, seen array<long>"


def _ask(chunk: int, keys: np.ndarray, added: np.ndarray, parts: int, bits: int) -> pa.RecordBatch:
    order = np.argsort(keys)
    keys, added = keys[order] >> np.uint64(64 - bits), added[order].astype("f4" if added.ndim > 1 else "i8")
    cuts = np.searchsorted(keys, np.arange(1, parts, dtype="u8") * np.uint64(2**bits // parts))
    rows = [(i, _packed(np.diff(k, prepend=np.uint64(0))), _packed(a)) for i, (k, a) in enumerate(zip(np.split(keys, cuts), np.split(added, cuts), strict=True)) if len(k)]
    part, keys, added = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array([chunk] * len(rows), pa.int64()), pa.array(part, pa.int32()), pa.array(keys, pa.binary()),
                                       pa.array(added, pa.binary())], ["chunk", "part", "keys", "added"])


def _sum_part(least: float):
    """Sum the counts of each key; sums under ``least`` become zero."""
    def summed(part: pa.Table) -> pa.Table:
        part, at, first, sizes = _by_key(part)
        sums = np.bincount(at, np.concatenate([_unpacked(a.as_py(), "i8") for a in part["added"]]))
        seen = [int(x) for x in (sums.sum(), *(np.count_nonzero(x) for x in (sums, sums == 1, sums == 2)))]
        sums[sums < least] = 0
        speaks = np.zeros(len(at), bool)
        speaks[first] = sums > 0
        return _tell(part, sums.astype("i8")[at], speaks, sizes, seen)
    return summed


def _weigh_part(part: pa.Table) -> pa.Table:
    """The backoff weight of each context, from what the chunks' n-grams take of it."""
    part, at, _, sizes = _by_key(part)
    added = np.concatenate([_unpacked(a.as_py(), "f4") for a in part["added"]]).reshape(-1, 2)
    weights = backoff_weights(np.stack([np.bincount(at, x) for x in added.T], axis=1))
    return _tell(part, weights.astype("f4")[at], np.zeros(len(at), bool), sizes, None)


def _by_key(part: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, list[int]]:
    """The rows in a fixed order, each asked key's number, where each number comes first, and the keys per row."""
    part = part.sort_by("chunk")
    asked = [np.cumsum(_unpacked(k.as_py(), "u8"), dtype="u8") for k in part["keys"]]
    _, first, at = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    return part, at, first, [len(k) for k in asked]


def _tell(part: pa.Table, sums: np.ndarray, speaks: np.ndarray, sizes: list[int], seen: list[int] | None) -> pa.Table:
    cuts = np.cumsum(sizes)[:-1]
    return pa.table([part["chunk"], part["part"], pa.array([_packed(x) for x in np.split(sums, cuts)], pa.binary()),
                     pa.array([_packed(np.packbits(x)) for x in np.split(speaks, cuts)], pa.binary()),
                     pa.array([seen] + [None] * (len(sizes) - 1), pa.list_(pa.int64()))], ["chunk", "part", "sums", "speaks", "seen"])


def _told(answers: list[dict] | None, keys: np.ndarray, kind: str = "i8") -> tuple[np.ndarray, np.ndarray]:
    """What a chunk was told of its keys, and for which of them it speaks."""
    own = sorted(answers or [], key=lambda a: a["part"])
    order = np.argsort(keys)
    sums, speaks = np.empty(len(keys)), np.empty(len(keys), bool)
    if own:
        parts = [_unpacked(a["sums"], kind) for a in own]
        sums[order] = np.concatenate(parts)
        speaks[order] = np.concatenate([np.unpackbits(_unpacked(a["speaks"], "u1"), count=len(p)) for a, p in zip(own, parts, strict=True)])
    return sums, speaks


def _gram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64-bit keys of n-grams, mixed from the keys of their contexts and last words."""
    x = contexts * np.uint64(0x9E3779B97F4A7C15) + (words ^ (words >> np.uint64(32)))
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class Chunk:
    """The texts of a chunk, by the corpus counts of its words, and all n-grams of frequent words in them."""

    def __init__(self, row: dict, order: int, min_count: int) -> None:
        keys, tokens, sizes = _unpacked(row["words"], "u8"), _unpacked(row["tokens"], "i4"), row["sizes"]
        n = _told(row["words_told"], keys)[0]
        self.starts = np.cumsum(sizes) - sizes
        in_learned = np.repeat(row["learned"].astype(bool), sizes)
        often = np.flatnonzero(n >= min_count)
        numbers = np.full(len(keys), -1)
        numbers[often] = np.arange(len(often))
        #: The number of each token's word, or -1 for a rare one, and the word's count.
        self.tokens, self.occurrences = numbers[tokens], n[tokens]
        self.words, self.word_counts = keys[often], n[often]
        #: For each length from 2, the n-grams as in ``Counts``, their keys, and how often learned texts hold them.
        self.grams: list[np.ndarray] = []
        self.keys, self.added = [self.words], []
        #: For each length, the n-gram that ends at each token, or -1.
        self.ending = [self.tokens.astype("i4")]
        size, level = max(len(self.words), 1), self.tokens
        for _ in range(1, order):
            before = self._before(level)
            here = np.flatnonzero((before >= 0) & (self.tokens >= 0))
            grams, at = np.unique(before[here] * size + self.tokens[here], return_inverse=True)
            level = np.full(len(level), -1)
            level[here] = at
            self.grams.append(grams)
            self.keys.append(_gram_keys(self.keys[-1][grams // size], self.words[grams % size]))
            self.added.append(np.bincount(at, in_learned[here], len(grams)))
            self.ending.append(level.astype("i4"))

    def _before(self, ending: np.ndarray) -> np.ndarray:
        """What ends at the token before each one in the same text, or -1."""
        before = np.r_[-1, ending[:-1]]
        before[self.starts] = -1
        return before

    def frequent(self, answers: list[dict] | None, seen: tuple[int, ...]) -> tuple[Counts, list[np.ndarray], np.ndarray, np.ndarray]:
        """The corpus counts of the frequent n-grams, for which the chunk speaks, and the keys and places of the contexts it asks about.

        These are the contexts that its texts fall back from, and those of the
        n-grams it speaks for. Their places are those in ``Automaton.backoff``, less one.
        """
        counts, speaks, keys, asks = Counts(*seen, self.words, [], [self.word_counts]), [], [self.words], []
        sums, first = _told(answers, np.concatenate(self.keys[1:])) if self.grams else (np.zeros(0), np.zeros(0, bool))
        cuts, size, numbers = np.cumsum([len(g) for g in self.grams])[:-1], max(len(self.words), 1), np.arange(len(self.words))
        shorter = np.full(len(self.words), -1)
        levels = zip(self.grams, self.keys[1:], np.split(sums, cuts), np.split(first, cuts), self.ending, self.ending[1:], strict=False)
        for grams, own, n, one, contexts, ending in levels:
            before, last = np.r_[numbers, -1][grams // size], grams % size
            tail = find(counts.grams[-1], np.r_[shorter, -1][before] * size + last) if counts.grams else last
            often = (n > 0) & (before >= 0) & (tail >= 0)  # an n-gram is no more frequent than what it holds, unless its key was mistaken
            entered = np.r_[numbers, -1][self._before(contexts)]
            asked = np.zeros(len(counts.totals[-1]), bool)
            asked[entered[(entered >= 0) & ~np.r_[often, False][ending]]] = True
            asked[before[often & one]] = True
            asks.append(asked)
            shorter = tail[often]
            counts.grams.append(before[often] * size + last[often])
            counts.totals.append(n[often])
            keys.append(own[often])
            speaks.append(one[often])
            numbers = np.where(often, np.cumsum(often) - 1, -1)
        places = np.flatnonzero(np.concatenate([np.zeros(0, bool), *asks]))
        return counts, speaks, np.concatenate([np.zeros(0, "u8"), *keys[:-1]])[places], places


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One chunk at a time, with arrays for its lists."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: x.values.to_numpy(zero_copy_only=False) if name in ("learned", "sizes") else
                   x.values if name == "doc_ids" else x.as_py() for name, x in row.items()}


SCORES = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _score_chunk(row: dict, order: int, min_count: int, seen: tuple[int, ...]) -> pa.RecordBatch:
    chunk = Chunk(row, order, min_count)
    counts, _, keys, places = chunk.frequent(row["grams_told"], seen)
    backoff = np.zeros(sum(len(t) for t in counts.totals[:-1]))
    backoff[places] = _told(row["contexts_told"], keys, "f4")[0]
    model, n = Automaton(counts, backoff), chunk.occurrences
    scores = model.follow(chunk.tokens, np.log10(model.word_probability(n)), chunk.starts)
    known, base, scores = (np.add.reduceat(x, chunk.starts) for x in ((n > 0).astype("i8"), np.log10((n + 1) / (seen[0] + seen[1] + 1)), scores))
    return pa.RecordBatch.from_arrays([
        row["doc_ids"], pa.array(row["learned"].astype(bool)), pa.array(row["sizes"].astype("i8")), pa.array(known),
        pa.array(np.full(len(scores), seen[0])), pa.array(base), pa.array(scores)],
        ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_texts(docs: DataFrame, *, order: int = 3, min_count: int = 3, chunk_bytes: int = 8 << 20) -> DataFrame:
    """Score all texts with a model learned from those marked ``learn``.

    ``docs`` has ``doc_id``, ``text`` and ``learn``; other columns are ignored.
    Words are separated by ASCII white space, with A-Z in lower case, and each
    text closes with one end token. The result has one row per input row:
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in learned
    texts), ``train_tokens``, ``base_score`` (add-one smoothed words) and
    ``score``, both log10 probabilities of the whole text.

    Contexts are n-grams of up to ``order - 1`` words. N-grams of two words or
    more enter the model when they occur ``min_count`` times, however large the
    corpus is. Word counts cover every word. A null or empty text is the end
    token alone, and a null ``learn`` means not learned. Without learned texts,
    every token has probability one.
    """
    spark = docs.sparkSession
    with shuffles_removed(spark):
        chunks = stored_by(docs.select("doc_id", "text", "learn").mapInArrow(_to_chunks(chunk_bytes), CHUNKS), "chunk", "chunks")
    tokens = chunks.select(F.explode("sizes").alias("n")).agg(F.sum("n")).first()[0] or 0
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(buckets, tokens >> 20)
    bits = min(64, 26 + tokens.bit_length())  # at any size, one n-gram in some ten million is taken for another

    def summed(asking: DataFrame, name: str, sum_part: Callable[[pa.Table], pa.Table]) -> DataFrame:
        told = asking.groupBy("part").applyInArrow(sum_part, TOLD)
        return stored_by(told.repartition(buckets, "chunk"), "chunk", name)

    def with_answers(chunks: DataFrame, **told: DataFrame) -> DataFrame:
        for name, answers in told.items():
            rows = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "sums", "speaks")).alias(f"{name}_told"))
            chunks = chunks.join(rows, "chunk", "left")
        return chunks

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            yield _ask(row["chunk"], _unpacked(row["words"], "u8"), _unpacked(row["counts"], "i8"), parts, bits)

    def ask_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row, order, min_count)
            yield _ask(row["chunk"], np.concatenate([np.zeros(0, "u8"), *chunk.keys[1:]]), np.concatenate([np.zeros(0), *chunk.added]), parts, bits)

    def ask_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            counts, speaks, keys, places = Chunk(row, order, min_count).frequent(row["grams_told"], seen)
            yield _ask(row["chunk"], keys, np.concatenate([np.zeros((0, 2)), *spent(counts, speaks)])[places], parts, bits)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score_chunk(row, order, min_count, seen) for row in _rows(batches))

    with shuffles_removed(spark):
        words = summed(chunks.select("chunk", "words", "counts").mapInArrow(ask_words, ASKED), "words", _sum_part(0))
        seen = tuple(x or 0 for x in words.filter("seen is not null").agg(*(F.sum(F.col("seen")[i]) for i in range(4))).first())
        texts = chunks.drop("counts")
        grams = summed(with_answers(texts.drop("doc_ids"), words=words).mapInArrow(ask_grams, ASKED), "grams", _sum_part(min_count))
        contexts = summed(with_answers(texts.drop("doc_ids"), words=words, grams=grams).mapInArrow(ask_contexts, ASKED), "contexts", _weigh_part)
    return with_answers(texts, words=words, grams=grams, contexts=contexts).mapInArrow(scored, SCORES)
