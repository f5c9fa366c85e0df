"""Toxicity by maximum-scoring segments over token log-odds.

Labelled texts give each word, and each word beginning, its log-odds between
toxic and clean text, with a Dirichlet prior from the counts of both. A
linear-time scan finds every maximal-scoring passage of a text. Log-odds scores
follow the extreme-value law of local alignment with scale 1, so clean text of n
words holds a passage of score S at most n * exp(-S) times on average. That
expectation turns the passages of a text into one probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loam.llm.texts import raw, stored

#: ASCII letters in lower case; other ASCII bytes separate words, and all other bytes stay.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Lengths in code points of the word beginnings that stand for all their inflected forms.
STEMS = (4, 5, 6)
#: The score from which a text counts as toxic.
TOXIC_FROM = 0.7


def words_of(text: bytes) -> list[bytes]:
    """The words of a text: runs of letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_WORD_BYTES).lower().split()


@dataclass
class ToxicityModel:
    """Log-odds of word beginnings, of whole words (ending in a space) and of all other words, and the toxic share."""

    log_odds: dict[bytes, float]
    other: float
    prior: float
    _known: dict[bytes, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: bytes) -> float:
        score = self._known.get(word)
        if score is None:
            text = word.decode("utf-8", "replace")
            found = [s for f in (word + b" ", *(text[:n].encode() for n in STEMS)) if (s := self.log_odds.get(f)) is not None]
            if len(self._known) >= 1 << 19:
                self._known.clear()
            score = self._known[word] = max(found, default=self.other)
        return score


def maximal_segments(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, as first and last position and score, in linear time.

    ``scores`` lists positions with the sum of the scores since the position before.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum with it
    total = 0.0
    for position, (at, score) in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        new = (position, position, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                found.append(new)
                break
            new = (found[j][0], new[1], found[j][2], new[3])
            del found[j:]
    return [(scores[a][0], scores[b][0], high - low) for a, b, low, high in found]


def passages(text: bytes, model: ToxicityModel) -> tuple[int, list[tuple[int, int, float]]]:
    """The number of words, and the maximal toxic passages as first word, last word and score."""
    words = words_of(text)
    scores = np.array([model.word_score(w) for w in words])
    hits = np.flatnonzero(scores > 0)
    runs: list[tuple[int, float]] = []
    end = 0
    for at in hits.tolist():
        if at > end:
            runs.append((end, (at - end) * model.other))
        runs.append((at, float(scores[at])))
        end = at + 1
    return len(words), maximal_segments(runs)


def evidence(n_words: int, segments: list[tuple[int, int, float]]) -> float:
    """Log of one over the expected count in clean text, summed over significant passages; else the best one's."""
    chance = np.log(max(n_words, 1))
    over = [score - chance for _, _, score in segments]
    return sum(x for x in over if x > 0) or max(over, default=-chance)


#: Texts count as copies if they share so many smallest hashes; texts that share half their word runs rarely do.
SMALLEST = 4


def _sketch(texts: pa.Array) -> pa.Array:
    """One number for the smallest hashes of a text's three-word runs, which only copies and close copies share."""
    found = []
    for text in raw(texts):
        words = words_of(text)
        runs = {xxhash.xxh3_64_intdigest(b" ".join(run)) for run in zip(words, words[1:], words[2:], strict=False)}
        least = nsmallest(SMALLEST, runs) or [xxhash.xxh3_64_intdigest(b" ".join(words))]
        found.append(xxhash.xxh3_64_intdigest(np.array(least, "u8").tobytes()))
    return pa.array(np.array(found, "u8").view("i8"))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(raw(batch.column(0)), batch.column(1).to_pylist(), strict=True):
            counts[toxic].update(set(words_of(text)))
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()).cast(pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
            ["word", "clean", "toxic"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, max_labelled: int = 500_000,
                 min_odds: float = 3.0, min_z: float = 2.0) -> ToxicityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` (0 or 1); rows with a null in any of these are ignored.

    About ``max_labelled`` labels are used at most, chosen by hash, so that they
    can be sent to the texts. Copies and close copies count once, and so does a
    word within a text. The model keeps all words and word beginnings whose
    log-odds are ``min_z`` standard errors above zero and at least ``min_odds``;
    the bounded number of labelled texts bounds these. Without toxic or without
    clean rows it has none.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = max_labelled / max(known.count(), 1)
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(known), "doc_id")
    texts = rows.groupBy(arrow_udf(_sketch, "long")("text").alias("sketch"), "toxic").agg(F.min("text").alias("text"))
    texts = stored(texts.select("text", "toxic"), "labelled")
    n_texts, n_toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    nothing = ToxicityModel({}, -0.001, (n_toxic or 0) / max(n_texts, 1))
    if not n_toxic or n_toxic == n_texts:
        return nothing
    counted = stored(texts.mapInArrow(_word_counts, "word string, clean long, toxic long")
                     .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "word_counts")
    clean, toxic = counted.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return nothing
    starts = [F.when(F.char_length("word") >= n, F.substring("word", 1, n)) for n in STEMS]
    tokens = (counted.select(F.explode(F.array_compact(F.array(F.concat("word", F.lit(" ")), *starts))).alias("token"), "clean", "toxic")
              .groupBy("token").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t")))
    # the prior of a token is its share of all texts, with the weight of a quarter of the toxic ones
    strength = toxic / 4
    prior = strength * (F.col("c") + F.col("t")) / F.lit(clean + toxic)
    t, c = F.col("t") + prior, F.col("c") + prior
    odds = F.log(t / (toxic + strength)) - F.log(c / (clean + strength))
    top = (tokens.withColumn("s", odds).withColumn("z", odds / F.sqrt(1 / t + 1 / c)).filter((F.col("z") >= min_z) & (F.col("s") >= min_odds))
           .orderBy("token").collect())
    whole = [r for r in top if r.token.endswith(" ")]
    q, p = sum(r.t for r in whole) / toxic, sum(r.c for r in whole) / clean
    other = float(np.log(max(1 - q, 0.1) / max(1 - p, 0.1)))
    return ToxicityModel({r.token.encode(): r.s for r in top}, min(other, -0.001), n_toxic / n_texts)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability from 0 to 1 that a text is toxic; null and empty texts get a low one."""
    base = float(np.log(max(model.prior, 1e-4) / max(1 - model.prior, 1e-4)))

    @arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.array([evidence(*passages(t, model)) for t in raw(batch)])
            yield pa.array(1 / (1 + np.exp(-np.clip(base + found, -50, 50))))
    return score(text)
