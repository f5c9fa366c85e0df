"""SimHash near-duplicates: fingerprints of word shingles, linked by an exact Hamming self-join.

Two 64-bit fingerprints that differ in at most four bits agree on at least one
of five blocks of bits. Each block in turn leads a binary trie, and fingerprints
that agree on it form a subtree. Inside, pairs of trie nodes are walked together
from the top bit down. A pair adds up its differing bits and is dropped as soon
as they exceed the budget, so only fingerprints that can link are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loam.llm.components import connected_components
from loam.llm.texts import raw, stored

BITS = 64


def simhash(text: bytes, shingle_words: int) -> bytes:
    """The fingerprint of one text, most significant byte first."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    line, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, "i8")
    spans = list(zip(first.tolist(), last.tolist(), strict=True))
    for some in (spans[i:i + 50_000] for i in range(0, len(spans), 50_000)):
        hashes = np.frombuffer(b"".join([digest(line[s:e], 42) for s, e in some]), "u1").reshape(-1, 8)
        ones += np.unpackbits(hashes, axis=1).sum(axis=0, dtype="i4")
    return np.packbits(2 * ones > len(spans)).tobytes()


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of each text as a long: a bit is set if over half of the shingle hashes set it.

    Shingles are runs of ``shingle_words`` words joined by a space, with A-Z in
    lower case and repeats included. A shorter text is one shingle. A text
    without words, or a null, has fingerprint 0.
    """
    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.frombuffer(b"".join([simhash(t, shingle_words) for t in raw(texts)]), ">i8").astype("i8"))
    return fingerprints(text)


def _first_at_least(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """The first position in each sorted range whose key is at least the bound, or the range's end."""
    low, high = low.copy(), high.copy()
    while (unsure := low < high).any():
        middle = (low + high) // 2
        reached = keys[np.minimum(middle, len(keys) - 1)] >= bound
        high = np.where(unsure & reached, middle, high)
        low = np.where(unsure & ~reached, middle + 1, low)
    return low


def trie_pairs(keys: np.ndarray, roots: np.ndarray, top_bit: int, budget: int, compare: int = 64) -> Iterator[np.ndarray]:
    """Positions of keys at most ``budget`` bits apart, in blocks of two rows.

    ``roots`` has a column per pair of trie nodes: the range of either node in
    ``keys`` and the bits they differ in so far. A node is a sorted range whose
    bits above ``top_bit`` agree. Node pairs of up to ``compare`` keys a side on
    average are compared directly.
    """
    stack = [(roots, top_bit)]
    while stack:
        (a0, a1, b0, b1, spent), bit = stack.pop()
        if len(a0) > 200_000:
            half = len(a0) // 2
            both = np.array([a0, a1, b0, b1, spent])
            stack += [(both[:, :half], bit), (both[:, half:], bit)]
            continue
        small = ((a1 - a0) * (b1 - b0) <= compare) | (bit < 0)
        if small.any():
            yield from _close_pairs(keys, a0[small], a1[small], b0[small], b1[small], budget)
        if small.all():
            continue
        a0, a1, b0, b1, spent = (x[~small] for x in (a0, a1, b0, b1, spent))
        one = np.uint64(1 << bit)
        am, bm = (_first_at_least(keys, low, high, (keys[low] | one) & ~(one - np.uint64(1))) for low, high in ((a0, a1), (b0, b1)))
        same = a0 == b0
        nodes = np.concatenate([
            [a0, am, b0, bm, spent], [am, a1, bm, b1, spent], [a0, am, bm, b1, spent + 1],
            np.array([am, a1, b0, bm, spent + 1])[:, ~same]], axis=1)
        stack.append((nodes[:, (nodes[4] <= budget) & (nodes[0] < nodes[1]) & (nodes[2] < nodes[3])], bit - 1))


def _close_pairs(keys, a0, a1, b0, b1, budget, block: int = 1 << 20) -> Iterator[np.ndarray]:
    """Compare every key of each first range with every key of its second one."""
    width = b1 - b0
    sizes = (a1 - a0) * width
    ends = np.cumsum(sizes)
    for start in range(0, int(ends[-1]) if len(ends) else 0, block):
        at = np.arange(start, min(start + block, int(ends[-1])))
        pair = np.searchsorted(ends, at, side="right")
        within = at - (ends[pair] - sizes[pair])
        a, b = a0[pair] + within // width[pair], b0[pair] + within % width[pair]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= budget)
        yield np.array([a[near], b[near]])


def join_labels(labels: np.ndarray, pairs: np.ndarray) -> None:
    """Merge the groups of each pair of positions; a group's label is its smallest position."""
    a, b = pairs
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (up := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = up


def _subtree_links(bounds: list[int], budget: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = list(batches)
        if not own:
            return
        turn, a, b, key, node = (c.to_numpy() for c in pa.Table.from_batches(own).columns)
        key = key.astype("u8")
        for t in np.unique(turn):
            of = np.flatnonzero(turn == t)
            of = of[np.lexsort((key[of], b[of], a[of]))]
            keys, left, right = key[of], a[of], b[of]
            starts = np.flatnonzero(np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
            ends = np.r_[starts[1:], len(of)]
            # a pair is one trie node with itself, or two nodes whose keys follow each other
            depth = bounds[t + 1] - bounds[t] + (left[starts] >> 58)
            second = (right[starts] & (1 << 58) - 1) << BITS - depth
            two = left[starts] != right[starts]
            split = _first_at_least(keys, starts, ends, second.astype("u8"))
            roots = np.array([starts, np.where(two, split, ends), np.where(two, split, starts), ends, np.zeros_like(starts)])
            labels = np.arange(len(of))
            for pairs in trie_pairs(keys, roots, BITS - 1 - (bounds[t + 1] - bounds[t]), budget):
                join_labels(labels, pairs)
            moved = np.flatnonzero(labels != np.arange(len(of)))
            yield pa.RecordBatch.from_arrays([pa.array(node[of[moved]]), pa.array(node[of[labels[moved]]])], ["a", "b"])
    return links


def hamming_links(prints: DataFrame, max_bits: int = 4, large: int = 500_000) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` bits apart, directly or through others.

    ``prints`` has distinct ``key`` longs and a ``node`` long for each. Links
    span the same components as the full list of pairs, with at most one row per
    fingerprint and block. Subtrees of over ``large`` fingerprints are dealt out
    as pairs of their own child nodes.
    """
    bounds = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    key = F.col("key")
    turned = [F.struct(F.lit(t).alias("turn"), key.bitwiseOR(F.lit(0)).alias("key") if not low else
                       F.shiftleft(key, low).bitwiseOR(F.shiftrightunsigned(key, BITS - low)).alias("key"),
                       F.lit(high - low).alias("width"))
              for t, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False))]
    rows = (prints.select("node", F.explode(F.array(*turned)).alias("r")).select("node", "r.*")
            .withColumn("top", F.expr("shiftrightunsigned(key, 64 - width)")))
    crowded = (rows.groupBy("turn", "top").count().filter(F.col("count") > large)
               .select("turn", "top", F.least(F.lit(12), F.ceil(F.log2(F.col("count") / large))).cast("int").alias("level")))
    rows = (rows.join(crowded, ["turn", "top"], "left").fillna(0, ["level"])
            .withColumn("prefix", F.expr("shiftrightunsigned(key, 64 - width - level)"))
            .withColumn("flip", F.explode(F.expr(
                f"filter(sequence(0L, shiftleft(1L, level) - 1), m -> bit_count(m) <= {max_bits})")))
            .withColumn("other", F.col("prefix").bitwiseXOR(F.col("flip"))))
    tag = F.expr("shiftleft(cast(level as long), 58)")
    rows = rows.select("turn", F.least("prefix", "other").bitwiseOR(tag).alias("a"),
                       F.greatest("prefix", "other").bitwiseOR(tag).alias("b"), "key", "node")
    return rows.repartition("turn", "a", "b").mapInArrow(_subtree_links(bounds, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every document by SimHash.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The
    result has one row per input row: ``doc_id``, ``fingerprint`` as a long and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``max_bits`` differing bits.

    Texts without words share fingerprint 0 and link like any others. Repeated
    rows get the same group. Rows without ``doc_id`` get a null group and link
    nothing.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.filter("doc_id is not null").groupBy(F.col("fingerprint").alias("key"))
                      .agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = connected_components(hamming_links(distinct, max_bits))
    reached = (distinct.join(groups, "node", "left")
               .select(F.col("key").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(reached, "fingerprint", "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
