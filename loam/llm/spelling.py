"""Spelling variants: words one edit apart, found through rare letter pairs.

An edit changes at most one of two letter pairs that don't overlap. So of two near
words, the one whose three rarest pairs end earlier in the order of rarity has a
pivot, one of two disjoint pairs among these, that the other keeps among its own
rarest pairs. If the edit comes later, it also keeps the pivot's distance from the
start of the word and all letters up to there; else those to the end. Words are
looked up by these, and each candidate's edit distance is then computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.llm.texts import stored

#: Words are runs of these letters.
LETTERS = "A-Za-zÀ-ÿ"
#: The rarity of letter pairs is counted in so many buckets, whatever the alphabet.
BUCKETS = 1 << 16
KEYS = "key long, pivot boolean, word string, n long"


def _ascii_lower(word: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def document_words(docs: DataFrame) -> DataFrame:
    """Each occurrence of a word in the texts, as ``doc_id, word``, with only A-Z put in lower case; null texts have none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))
    return runs.select("doc_id", _ascii_lower(F.col("word")).alias("word"))


def disjoint_pivots(pairs: list[tuple[int, int]], count: int = 2) -> list[int]:
    """The positions of ``count`` pairs that don't overlap, with the smallest sum of weights.

    ``pairs`` are positions in rising order, each with its weight.
    """
    best: list[list[tuple[int, list[int]] | None]] = [[(0, [])] + [None] * count]
    for i, (at, weight) in enumerate(pairs):
        apart = next((j for j in range(i, 0, -1) if pairs[j - 1][0] + 2 <= at), 0)
        row = list(best[i])
        for k in range(1, count + 1):
            if (before := best[apart][k - 1]) and (row[k] is None or before[0] + weight < row[k][0]):
                row[k] = before[0] + weight, [*before[1], at]
        best.append(row)
    return best[-1][count][1]


def _lookup_keys(counts: dict[int, int]):
    """For each word, the keys it is found by and, as a pivot, the keys it asks for."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, pivots, rows = [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                pairs = [word[i:i + 2] for i in range(len(word) - 1)]
                order = [(counts[crc32(p.encode()) % BUCKETS], p) for p in pairs]
                last = sorted(order)[2]
                rare = [i for i, x in enumerate(order) if x <= last]
                asking = disjoint_pivots([(i, order[i][0]) for i in rare])
                for i in rare:
                    for place in (f"{word[:i + 2]}>", f"<{word[i:]}"):
                        found.append(crc32(place.encode()) << 32 | crc32(place[::-1].encode()))
                        pivots.append(i in asking)
                        rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.uint64()).view(pa.int64()), pa.array(pivots, pa.bool_()),
                                              *(c.take(pa.array(rows, pa.int64())) for c in batch.columns)], ["key", "pivot", "word", "n"])
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that one inserted, deleted or replaced code point turns into each other.

    ``words`` has ``word``, of four code points or more, and ``n``. Both orders of
    a pair appear, as ``word, n, near, near_n``.
    """
    places = words.select("word", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("at"))
    bucket = F.crc32(F.substring("word", F.col("at"), F.lit(2)).cast("binary")) % BUCKETS
    counts = {r.bucket: r.n for r in places.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).collect()}
    keys = stored(words.select("word", "n").mapInArrow(_lookup_keys(counts), KEYS), "word_keys")
    found = keys.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # the longer of equal words can be on either side, so a pair may be found twice
    pairs = (keys.filter("pivot").drop("pivot").join(found, "key")
             .filter((F.col("word") != F.col("near")) & (F.abs(F.char_length("word") - F.char_length("near")) <= 1))
             .filter(F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                                                              F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def group_variants(occurrences: DataFrame, *, min_chars: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """Lead each rare spelling back to the frequent word it is a variant of.

    ``occurrences`` has a row per occurrence of a ``word``; other columns are
    ignored. Words of at least ``min_chars`` (four or more) code points that occur
    ``min_count`` times take part. The result has one row for each: ``word``, ``n``,
    ``n_near`` (words one edit away), ``form`` (the most frequent of these, the first
    in code-point order on ties, if it is ``dominance`` times as frequent; else null),
    ``form_n``, and ``root``, where following the forms ends.

    Null words are ignored, and a table without frequent words gives no rows.
    Words that differ in letter case or accents are different words.
    """
    if min_chars < 4 or dominance < 2:
        raise ValueError("words need four code points, and forms must be more frequent than their variants")
    words = stored(occurrences.filter(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= min_count), "words")
    most = words.agg(F.max("n")).first()[0] or 0
    nearest = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    variants = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), nearest.alias("best"))
    is_form = -F.col("best.order") >= dominance * F.col("n")
    variants = stored(variants.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                      F.when(is_form, -F.col("best.order")).alias("form_n")), "variants")
    roots = variants.filter("form is not null").select("word", F.col("form").alias("root"))
    steps = 1  # that a root stands for; each round doubles them, until no word is frequent enough to lie further
    while min_count * dominance ** (steps + 1) <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return (words.join(variants, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
