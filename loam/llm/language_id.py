"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent character n-grams. A
document's own most frequent n-grams are compared with each profile by how far
each n-gram is out of place, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SPACE = 32
#: Code points that are counted at a time, which bounds the memory for long texts.
BLOCK = 1 << 19
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else SPACE for i in range(0x110000)], "u4")


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters, and how often each occurs.

    Any run of other characters counts as one space, and so do both ends of the
    text. An n-gram packs its code points into one integer, 21 bits each. A text without letters has none.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "u4")]
    codes = codes[np.r_[True, (codes[1:] != SPACE) | (codes[:-1] != SPACE)]]
    return add_counts([_count_grams(codes[i:i + BLOCK + 2].astype("i8")) for i in range(0, len(codes), BLOCK)])


def _count_grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that start at the first ``BLOCK`` code points."""
    pairs = codes[:-1] << 21 | codes[1:]
    singles = codes[:BLOCK]
    return np.unique(np.concatenate([singles[singles != SPACE], pairs[:BLOCK], pairs[:-1] << 21 | codes[2:]]), return_counts=True)


def add_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of several counts, and the sum of each."""
    if len(parts) == 1:
        return parts[0]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype("i8")


def top_ngrams(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in rank order; the smaller n-gram comes first among equals."""
    if len(grams) > size:
        least = np.partition(counts, -size)[-size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for lang in set(langs):
            grams, counts = ngrams(" ".join([t for of, t in zip(langs, texts, strict=True) if of == lang]))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def fit_profiles(labelled: DataFrame, size: int = 400) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, in rank order.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are
    ignored. All texts count in full. Only the profiles come to the driver.
    """
    counts = (labelled.select("lang", "text").filter("lang is not null and text is not null")
              .mapInArrow(_count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def predict_language(text: Column, profiles: dict[str, list[int]], size: int = 400) -> Column:
    """The language of each text and a score from 0 to 1, as a struct ``lang, score``.

    The score is the share by which the nearest profile is nearer than the next
    one. Of equally near languages, the first by name is taken, with score 0. A
    null text, a text without letters, or any text when there are no profiles,
    is ``und`` with score 0.
    """
    names = sorted(profiles)
    known = np.array(sorted({g for p in profiles.values() for g in p}), "i8")
    places = np.full((len(known) + 1, len(names)), -1, "i8")
    for column, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), column] = np.arange(len(profiles[name]))

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for content in texts.to_pylist():
            grams, counts = ngrams(content or "")
            lang, score = UNKNOWN, 0.0
            if names and len(grams):
                own = top_ngrams(grams, counts, size)
                at = np.searchsorted(known, own)
                place = places[np.where(known[np.minimum(at, len(known) - 1)] == own, at, len(known))]
                distance = np.where(place < 0, size, np.abs(place - np.arange(len(own))[:, None])).sum(axis=0)
                nearest = np.argsort(distance, kind="stable")
                lang = names[nearest[0]]
                if len(names) == 1:
                    score = 1 - distance[0] / (size * len(own))
                elif distance[nearest[1]]:
                    score = 1 - distance[nearest[0]] / distance[nearest[1]]
            langs.append(lang)
            scores.append(float(score))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return predict(text)
