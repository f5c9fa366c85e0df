"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median along a random
direction. Vectors near a split go to both sides, so close pairs rarely part,
and several trees make up for those that do. The upper levels are fitted on a
bounded sample and deal the vectors out to tasks. The tasks go on splitting
their own vectors and compare those that share a leaf. Verified links are
joined into groups, and links are then counted exactly within each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from loam.llm.components import connected_components
from loam.llm.simhash import join_labels
from loam.llm.texts import stored

LEAF = 1000
#: Vectors that one task compares with each other, or with as many others.
BLOCK = 20_000


def split(vectors: np.ndarray, direction: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Positions on either side of the median along a direction; those within ``spill`` of it are on both."""
    along = vectors @ direction
    middle = float(np.median(along))
    return np.flatnonzero(along <= middle + spill), np.flatnonzero(along >= middle - spill), middle


def random_direction(rng: np.random.Generator, size: int) -> np.ndarray:
    direction = rng.standard_normal(size)
    return direction / np.linalg.norm(direction)


def grow(vectors: np.ndarray, rng: np.random.Generator, leaf: int):
    """A tree as nested ``(direction, threshold, low, high)``; a leaf is None."""
    if len(vectors) <= leaf:
        return None
    direction = random_direction(rng, vectors.shape[1])
    low, high, middle = split(vectors, direction, 0.0)
    if max(len(low), len(high)) > 0.9 * len(vectors):
        return None
    return direction, middle, grow(vectors[low], rng, leaf), grow(vectors[high], rng, leaf)


def route(tree, vectors: np.ndarray, rows: np.ndarray, spill: float, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves of a tree that the given rows reach, each with its rows."""
    if tree is None or not len(rows):
        yield path, rows
        return
    direction, middle, low, high = tree
    along = vectors[rows] @ direction
    yield from route(low, vectors, rows[along <= middle + spill], spill, 2 * path)
    yield from route(high, vectors, rows[along >= middle - spill], spill, 2 * path + 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype("f8")


def _leaves(trees: dict[int, list], spill: float):
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(1).value_lengths())
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                vectors = _matrix(batch.column(1).take(pa.array(own)))
                for number, tree in enumerate(trees[int(size)]):
                    for path, rows in route(tree, vectors, np.arange(len(own)), spill):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([f"{size}/{number}/{path}"] * len(rows)), *(c.take(pa.array(own[rows])) for c in batch.columns)],
                            ["leaf", "node", "unit"])
    return leaves


def _blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Deal each group's rows out to tasks: a group of several blocks gets a task per pair of blocks."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).filter("blocks > 1")
    return (rows.join(sizes, group, "left").fillna(1, ["blocks"])
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task; the first three columns name it."""
    own = list(batches)
    if own:
        table = pa.Table.from_batches(own)
        numbered = table.append_column("_at", pa.array(np.arange(len(table))))
        for rows in numbered.group_by(table.column_names[:3], use_threads=False).aggregate([("_at", "list")])["_at_list"]:
            yield table.take(rows.values)


def close_pairs(units: np.ndarray, block: np.ndarray, within: bool, threshold: float, rows: int = 1000) -> Iterator[np.ndarray]:
    """Positions of vectors with a cosine of at least ``threshold``, in blocks; both orders of a pair appear."""
    for start in range(0, len(units), rows):
        near = units[start:start + rows] @ units.T >= threshold
        near &= (block[start:start + rows, None] == block) == within
        a, b = np.nonzero(near)
        yield np.array([a + start, b])


def _leaf_links(threshold: float, spill: float):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tasks(batches):
            node, block = table["node"].to_numpy(), table["block"].to_numpy()
            units = _matrix(table["unit"].combine_chunks())
            within = table["i"][0] == table["j"][0]
            # each tree's leaf goes on splitting along directions of its own, the same in every task that shares it
            labels, rng = np.arange(len(node)), np.random.default_rng(list(table["leaf"][0].as_py().encode()))
            open_ = [np.arange(len(node))]
            while open_:
                rows = open_.pop()
                if len(rows) > LEAF:
                    low, high, _ = split(units[rows], random_direction(rng, units.shape[1]), spill)
                    if max(len(low), len(high)) < 0.9 * len(rows):
                        open_ += [rows[low], rows[high]]
                        continue
                for pairs in close_pairs(units[rows], block[rows], within, threshold):
                    join_labels(labels, rows[pairs])
            moved = np.flatnonzero(labels != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[labels[moved]])], ["a", "b"])
    return links


def _link_counts(threshold: float):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tasks(batches):
            node, block, copies = (table[c].to_numpy() for c in ("node", "block", "copies"))
            units, within = _matrix(table["unit"].combine_chunks()), table["i"][0] == table["j"][0]
            links = np.zeros(len(node), "i8")
            for a, b in close_pairs(units, block, within, threshold):
                np.add.at(links, a[a != b], copies[b[a != b]])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(links)], ["node", "links"])
    return counted


def _units(vectors: pa.Array) -> pa.Array:
    """Each vector at length one in double precision, or null if it has no direction."""
    units: list[np.ndarray | None] = []
    for vector in vectors:
        values = vector.values.to_numpy(zero_copy_only=False).astype("f8") if vector.is_valid else np.zeros(0)
        largest = np.abs(values).max(initial=0.0)  # divides first, so that no square overflows or vanishes
        usable = 0 < largest < np.inf
        units.append(values / largest / np.linalg.norm(values / largest) if usable else None)
    return pa.array(units, pa.list_(pa.float64()))


def near_duplicates(vectors: DataFrame, *, threshold: float = 0.95, trees: int = 8, spill: float = 0.03,
                    sample: int = 50_000) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The
    result has one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` reachable over
    links, itself included) and ``kept``, true for that one.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing; so do rows without ``vec_id``, whose group is
    null. Vectors of different sizes don't link. Equal vectors are compared
    once, and a repeated row counts as another vector. The upper tree levels are
    fitted on about ``sample`` vectors, chosen by hash. Links between groups can
    be missed if all ``trees`` part them; within a group none is.
    """
    rows = vectors.select("vec_id", arrow_udf(_units, "array<double>")("embedding").alias("unit"))
    usable = rows.filter("vec_id is not null and unit is not null")
    distinct = stored(usable.groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                      .select("node", "unit", "copies"), "distinct_vectors")
    total = distinct.count()
    share = min(1.0, sample / max(total, 1))
    sizes = [r[0] for r in distinct.select(F.size("unit")).distinct().collect()]
    picked = distinct.select("unit").filter(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * share)).limit(2 * sample).collect()
    forest = {}
    for size in sizes:
        fitted = np.array([r.unit for r in picked if len(r.unit) == size], "f8").reshape(-1, size)
        forest[size] = [grow(fitted, np.random.default_rng([size, t]), max(16, int(BLOCK / 4 * share))) for t in range(trees)]
    leaves = distinct.select("node", "unit").mapInArrow(_leaves(forest, spill), "leaf string, node long, unit array<double>")
    links = (_blocks(leaves, "leaf", BLOCK).select("leaf", "i", "j", "block", "node", "unit").repartition("leaf", "i", "j")
             .mapInArrow(_leaf_links(threshold, spill), "a long, b long"))
    groups = stored(connected_components(links), "groups")
    members = _blocks(distinct.join(groups, "node"), "component", BLOCK)
    counts = (members.select("component", "i", "j", "block", "node", "unit", "copies").repartition("component", "i", "j")
              .mapInArrow(_link_counts(threshold), "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    found = (distinct.join(groups, "node", "left").join(counts, "node", "left")
             .select("unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    linked = usable.join(found, "unit").select("vec_id", "n_links", "component_id")
    alone = rows.filter("vec_id is null or unit is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
