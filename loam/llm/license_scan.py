"""Licence notices by a positional index of rare words.

The templates are indexed by their words of highest inverse document frequency.
A file's occurrences of those words propose where a template may start, other
rare words of the template must stand at their relative positions, and the
template's key phrase must be there in full. Everything runs in Spark's own
array functions, one file at a time, without a shuffle.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates the words of a text in lower case: all but a-z, 0-9 and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
BASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices, each with its label and the phrase that must be there in full.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software for any purpose"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0", "cc0 1 0"),
]


@dataclass(frozen=True)
class Template:
    """A notice as words with weights; ``rare`` are the positions of its rarest words inside the key phrase."""

    label: str
    words: tuple[str, ...]
    weights: tuple[float, ...]
    key: range
    rare: tuple[int, ...]


def build_index(notices: list[tuple[str, str, str]]) -> list[Template]:
    """Weigh each word by its inverse document frequency over the notices."""
    texts = [tuple(notice.split()) for _, notice, _ in notices]
    idf = {w: 1 + math.log(len(texts) / sum(w in t for t in texts)) for text in texts for w in text}
    found = []
    for (label, _, phrase), words in zip(notices, texts, strict=True):
        key = tuple(phrase.split())
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        inside = range(start, start + len(key))
        rare = sorted(inside, key=lambda i: (-idf[words[i]], -len(words[i]), i))[:3]
        found.append(Template(label, words, tuple(idf[w] for w in words), inside, tuple(rare)))
    return found


def _starts(spots: Column, words: Column, text: tuple[str, ...], rare: tuple[int, ...], key: range) -> Column:
    """Where a text starts, by its rarest word, then its other rare words, then all of its key phrase."""
    checked = dict.fromkeys([*rare[1:], *key])

    def here(spot: Column) -> Column:
        found = spot["word"] == text[rare[0]]
        for i in checked:
            if i != rare[0]:
                found &= F.coalesce(F.get(words, spot["at"] + (i - rare[0])) == text[i], F.lit(False))
        return found
    return F.transform(F.filter(spots, here), lambda spot: spot["at"] - rare[0])


def _weight(words: Column, template: Template, start: Column) -> Column:
    """The share of a template's weight that stands in place from ``start`` on."""
    there = [F.when(F.get(words, start + i) == w, weight).otherwise(0.0)
             for i, (w, weight) in enumerate(zip(template.words, template.weights, strict=True))]
    total = there[0]
    for x in there[1:]:
        total += x
    return total / sum(template.weights)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, *, carry: tuple[str, ...] = (), notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Find licence notices in whole texts.

    ``docs`` has ``doc_id`` and ``text``; other columns than those named in
    ``carry`` are ignored. The result has one row per input row: ``doc_id``, the
    carried columns, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (the smallest and largest start of these,
    in words from 0, else null), ``base_labels``, ``labels`` (with those of the
    notices found) and ``score``, the largest share of a notice's weight found
    in place, 1 for a base phrase alone and 0 without any label.

    Label lists are distinct, sorted and joined by commas, and empty if nothing
    is found. A null text has no words.
    """
    index = build_index(notices)
    base = [(tuple(re.split(" ", phrase)), label) for phrase, label in BASE.items()]
    rarest = {words: max(range(len(words)), key=lambda i: (words[i] not in ("license", "version", "under", "the", "by", "2"), i)) for words, _ in base}
    anchors = sorted({t.words[t.rare[0]] for t in index} | {words[at] for words, at in rarest.items()})
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words, spots = F.col("_words"), F.col("_spots")
    known = F.array(*map(F.lit, anchors))
    located = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda s: s["word"].isin(anchors))
    nothing = F.array().cast("array<struct<word: string, at: int>>")

    def base_hits(text: tuple[str, ...], label: str) -> Column:
        starts = _starts(spots, words, text, (rarest[text],), range(len(text)))
        return F.transform(starts, lambda start: F.struct(start.alias("at"), F.lit(label).alias("label")))

    def notice_hits(template: Template) -> Column:
        starts = _starts(spots, words, template.words, template.rare, template.key)
        return F.transform(starts, lambda start: F.struct(F.lit(template.label).alias("label"), _weight(words, template, start).alias("weight")))

    hits = [base_hits(*phrase) for phrase in base]
    found = [notice_hits(template) for template in index]
    return (docs.select("doc_id", *carry, F.array_remove(F.split(lower, GAP), "").alias("_words"))
            .withColumn("_spots", F.when(F.arrays_overlap(words, known), located).otherwise(nothing))
            .withColumn("_base", F.when(F.size(spots) > 0, F.concat(*hits)))
            .withColumn("_found", F.when(F.size(spots) > 0, F.concat(*found)))
            .select("doc_id", *carry, F.size(words).cast("long").alias("n_words"),
                    F.coalesce(F.size("_base"), F.lit(0)).cast("long").alias("n_base"),
                    F.array_min("_base.at").cast("long").alias("first_word"), F.array_max("_base.at").cast("long").alias("last_word"),
                    F.coalesce(_joined(F.col("_base.label")), F.lit("")).alias("base_labels"),
                    F.coalesce(_joined(F.concat("_base.label", "_found.label")), F.lit("")).alias("labels"),
                    F.when(F.size("_found") > 0, F.array_max("_found.weight")).when(F.size("_base") > 0, 1.0).otherwise(0.0).alias("score")))
