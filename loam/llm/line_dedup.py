"""Line deduplication: lines that several documents share stay in one of them only.

A line's key is the line without white space at its ends, with A-Z in lower
case. Spark counts the documents of each key, and documents get back the keys
they have to drop. Keys travel as 128-bit hashes, so shuffles carry 24 bytes a
line whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loam.llm.texts import SPACE, raw, stored


KEPT = "struct<text: string, n_lines: bigint, n_dropped: bigint>"


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)


def _key_hash(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line.strip(SPACE))


def _line_keys(min_chars: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, hashes = batch.column(0), [], []
            for text in raw(batch.column(1)):
                found = {k for line in text.lower().split(b"\n") if _long_enough(k := line.strip(SPACE), min_chars)}
                counts.append(len(found))
                hashes += map(xxhash.xxh3_128_digest, found)
            halves = np.frombuffer(b"".join(hashes), ">i8").astype("i8").reshape(-1, 2)
            owners = ids.take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [owners, pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["doc_id", "h1", "h2"])
    return keys


def _without_lines(text: pa.Array, drop: pa.Array) -> pa.Array:
    kept, n_lines, n_dropped = [], [], []
    for content, keys in zip(raw(text), drop.to_pylist(), strict=True):
        lines = content.split(b"\n")
        n_lines.append(len(lines))
        if keys:
            gone = set(keys)
            lines = [x for x, low in zip(lines, content.lower().split(b"\n"), strict=True) if _key_hash(low) not in gone]
            content = b"\n".join(lines)
        n_dropped.append(n_lines[-1] - len(lines))
        kept.append(content)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, *, carry: tuple[str, ...] = (), min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop lines whose key is in ``min_docs`` documents or more, except in the smallest ``doc_id`` holding it.

    ``docs`` has ``doc_id`` and ``text``. The result has one row per input row:
    ``doc_id``, the columns named in ``carry``, ``text`` with the kept lines in
    their order, ``n_lines`` before dropping and ``n_dropped``. Other columns
    are ignored, and ``carry`` may not name columns of the result.

    Keys shorter than ``min_chars`` code points always stay, so blank lines do.
    A null text is one empty line. Repeated rows of one ``doc_id`` are the same
    document and keep or lose the same lines. A row without ``doc_id`` keeps
    all its lines and makes no other document lose any.
    """
    keys = stored(docs.select("doc_id", "text").filter("doc_id is not null")
                  .mapInArrow(_line_keys(min_chars), "doc_id long, h1 long, h2 long"), "line_keys")
    # written before the join, so that a very common line is counted in parts and its rows are joined in parts
    shared = stored(keys.groupBy("h1", "h2")
                    .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.count("*").alias("docs"))
                    .filter((F.col("last") > F.col("owner")) & (F.col("docs") >= min_docs)).select("h1", "h2", "owner"), "shared_lines")
    digest = F.unhex(F.concat(*(F.lpad(F.hex(F.col(h)), 16, "0") for h in ("h1", "h2"))))
    drops = (keys.join(shared, ["h1", "h2"]).filter(F.col("doc_id") > F.col("owner"))
             .groupBy("doc_id").agg(F.collect_set(digest).alias("drop")))
    carried = F.struct(F.lit(0).alias("none"), *(F.col(c).alias(f"c{i}") for i, c in enumerate(carry)))
    base = docs.select("doc_id", "text", carried.alias("carried")).join(drops, "doc_id", "left")
    return (base.withColumn("kept", arrow_udf(_without_lines, KEPT)("text", "drop"))
            .select("doc_id", *(F.col(f"carried.c{i}").alias(c) for i, c in enumerate(carry)), "kept.text", "kept.n_lines", "kept.n_dropped"))
