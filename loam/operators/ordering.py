"""Order-dependent operators stated as Spark jobs: numbering, splits and batches.

A DataFrame has no row order, so every operator here takes an explicit,
unique ordering key. Global numbering never pulls the table into one task:
rows are sorted into ranges, the rows per range are counted, and a prefix sum of
that small table gives each range its offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loam.session import cut_lineage

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: list[ColumnLike], out: str = "position",
                start: int = 1, ranges: int | None = None) -> DataFrame:
    """Gap-free numbers ``start..start+n-1`` in the order of ``order_by``.

    ``order_by`` must identify rows uniquely. The input is computed once. Its
    rows are sorted into ranges and written with their place in the range; the
    rows before each range come from one count per range. ``ranges`` sets the
    number of ranges, which otherwise follows the shuffle settings.
    """
    keys = [_col(c) for c in order_by]
    known = cut_lineage(df)
    sorted_rows = known.repartitionByRange(*([ranges] if ranges else []), *keys).sortWithinPartitions(*keys)
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = cut_lineage(sorted_rows.withColumns({"_range": F.spark_partition_id(), "_in_range": in_range}))
    # one row per range, so one task sums them
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    position = (F.col("_before") + F.col("_in_range") + F.lit(start)).cast("long")
    return placed.join(F.broadcast(offsets), "_range").withColumn(out, position).drop("_range", "_in_range", "_before")


def numeric_id(c: ColumnLike) -> Column:
    """A decimal-string id as a number, so that '2' sorts before '10'."""
    return _col(c).try_cast("bigint")


def first_rows(df: DataFrame, order_by: list[ColumnLike], n: int | None = None, out: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order_by`` with their 1-based position; ``None`` keeps all."""
    keys = [_col(c) for c in order_by]
    if n is None:
        return number_rows(df, keys, out=out)
    top = df.orderBy(*keys).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def ordered_split(df: DataFrame, position: str, n: int, first: str, rest: str, share: float,
                  out: str = "split") -> DataFrame:
    """Give the first ``floor(share * n)`` positions label ``first``, the others ``rest``."""
    cut = math.floor(share * n + 1e-9)
    return df.withColumn(out, F.when(F.col(position) <= F.lit(cut), F.lit(first)).otherwise(F.lit(rest)))


def pad_right(ids: ColumnLike, length: ColumnLike, pad: Column) -> Column:
    """``ids`` followed by ``pad`` up to ``length`` elements; never truncates."""
    ids = _col(ids)
    missing = F.greatest(_col(length) - F.size(ids), F.lit(0))
    return F.concat(ids, F.array_repeat(pad, missing))
