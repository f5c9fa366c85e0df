"""Quality rules whose thresholds come from the documents themselves.

Measures of each text are summarised in mergeable quantile sketches per language
and source. A document fails when a measure lies far above what is usual for its
language and source, so the rules adapt to each source instead of using one
cutoff for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loam.llm.texts import SPACE, raw, stored

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MEASURES = "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint>"


def _repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    windows = np.zeros(len(words) - WINDOW + 1, "u8")
    for i in range(WINDOW):
        windows += hashes[i:i + len(windows)] * np.uint64(0x9E3779B97F4A7C15 + 2 * i * 0x632BE59BD9B4E019 & (1 << 64) - 1)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.flatnonzero(np.isin(windows, twice))
    edges = np.zeros(len(words) + 1, "i8")
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measures(texts: pa.Array) -> pa.Array:
    rows = []
    for text in raw(texts):
        words = text.split()
        inside = b"".join(words)
        lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
        rows.append((len(words), len(inside.decode("utf-8", "replace")), len(inside) - len(inside.translate(None, SYMBOLS)),
                     len(lines) - len(set(lines)), _repeated_words(words)))
    columns = np.array(rows, "i8").reshape(-1, 5).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns],
                                      ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


#: What is judged.
RATES = {
    "symbol_rate": "n_symbols / greatest(word_chars, 1)",
    "dup_line_rate": "n_dup_lines / greatest(n_words, 1)",
    "repeat_rate": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "log_words": "ln(greatest(n_words, 1))",
}
#: What can be too high, with the value up to which it is harmless in any source, and what can be too low.
TOO_HIGH = {"symbol_rate": 0.01, "dup_line_rate": 0.05, "repeat_rate": 0.1, "word_length": 0.0}
TOO_LOW = ("word_length", "log_words")


def judge_quality(docs: DataFrame, *, tail: float = 0.1, margin: float = 2.0, min_group: int = 200) -> DataFrame:
    """Measure every text and keep those that are usual for their language and source.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored. The result has one row per input row: ``doc_id``, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier
    one), ``n_repeat_words`` (words in repeated five-word windows),
    ``base_failed`` and ``kept``.

    ``base_failed`` holds for texts of under ten words and for texts with over a
    fifth of their words in repeated windows. Of the others, those are kept whose
    shares of symbols, repeated lines and repeated words and whose mean word length
    are not unusually high, and whose mean word length and number of words are not
    unusually low. Usual values end beyond the group's upper or lower ``tail``
    quantile, by ``margin`` times its distance from the median. Groups of under ``min_group`` documents
    blend their quantiles with those of their language, the more so the fewer they
    are, so that no group size switches the rule. A null language or source is a
    group of its own. A null text has no words.
    """
    measured = stored(docs.select("doc_id", F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                                  arrow_udf(_measures, MEASURES)("text").alias("m")).select("doc_id", "_lang", "_source", "m.*"), "measures")
    rated = measured.withColumns({name: F.expr(f"double({rate})") for name, rate in RATES.items()})
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    by_source = rated.filter(~failed).groupBy("_lang", "_source").agg(
        F.count("*").alias("docs"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATES))
    by_lang = by_source.groupBy("_lang").agg(*(F.kll_merge_agg_double(name).alias(f"{name}_all") for name in RATES))
    own = F.least(F.col("docs") / min_group, F.lit(1.0))

    def limit(name: str, end: float) -> F.Column:
        middle, outer = (own * F.kll_sketch_get_quantile_double(name, F.lit(q)) + (1 - own) * F.kll_sketch_get_quantile_double(f"{name}_all", F.lit(q))
                         for q in (0.5, end))
        return outer + margin * (outer - middle)

    highest = [F.greatest(limit(name, 1 - tail), F.lit(harmless)).alias(f"max_{name}") for name, harmless in TOO_HIGH.items()]
    lowest = [limit(name, tail).alias(f"min_{name}") for name in TOO_LOW]
    limits = (by_source.alias("s").join(by_lang.alias("l"), F.col("s._lang").eqNullSafe(F.col("l._lang")))
              .select(F.col("s._lang").alias("of_lang"), F.col("s._source").alias("of_source"), *highest, *lowest))
    usual = F.lit(True)
    for name in TOO_HIGH:
        usual &= F.coalesce(F.col(name) <= F.col(f"max_{name}"), F.lit(True))
    for name in TOO_LOW:
        usual &= F.coalesce(F.col(name) >= F.col(f"min_{name}"), F.lit(True))
    return (rated.join(limits, F.col("_lang").eqNullSafe(F.col("of_lang")) & F.col("_source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & usual).alias("kept")))
